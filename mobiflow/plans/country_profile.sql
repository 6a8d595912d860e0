-- country_profile: reference statement in DuckDB SQL over the typed views.
WITH s AS (
  SELECT country_of_home_institution AS country, count(*) AS sent,
         sign(avg(CASE WHEN age > 0 THEN age END)) * ceil(abs(avg(CASE WHEN age > 0 THEN age END)) * 1000 - 0.5) / 1000 AS mean_age,
         sign((count_if(gender = 'F') / nullif(count_if(gender IS NOT NULL), 0))) * ceil(abs((count_if(gender = 'F') / nullif(count_if(gender IS NOT NULL), 0))) * 1000 - 0.5) / 1000 AS female_share,
         sign(avg(CASE WHEN mobility_type IN ('S', 'P') THEN grant_amount END)) * ceil(abs(avg(CASE WHEN mobility_type IN ('S', 'P') THEN grant_amount END)) * 100 - 0.5) / 100 AS mean_grant,
         count(*) FILTER (WHERE period = 'F') AS full_year
  FROM classified GROUP BY 1),
r AS (SELECT country_of_host_institution AS country, count(*) AS received FROM typed GROUP BY 1)
SELECT s.country, s.sent, coalesce(r.received, 0)::BIGINT AS received, mean_age, female_share, mean_grant, full_year
FROM s LEFT JOIN r ON s.country = r.country
