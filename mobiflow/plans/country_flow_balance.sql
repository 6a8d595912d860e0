-- country_flow_balance: reference statement in DuckDB SQL over the typed views.
WITH s AS (SELECT country_of_home_institution AS country, count(*) AS sent FROM typed GROUP BY 1),
r AS (SELECT country_of_host_institution AS country, count(*) AS received FROM typed
      WHERE regexp_full_match(country_of_host_institution, '[A-Z]+') GROUP BY 1)
SELECT coalesce(s.country, r.country) AS country, coalesce(s.sent, 0)::BIGINT AS sent, coalesce(r.received, 0)::BIGINT AS received
FROM s FULL OUTER JOIN r ON s.country = r.country
