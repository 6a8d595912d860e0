-- institution_directory: reference statement in DuckDB SQL over the typed views.
WITH s AS (SELECT home_institution AS code, count(*) AS sent FROM typed WHERE home_institution <> '' GROUP BY 1),
r AS (SELECT host_institution AS code, count(*) AS received FROM typed WHERE host_institution <> '' GROUP BY 1),
c AS (SELECT coalesce(s.code, r.code) AS code, coalesce(sent, 0)::BIGINT AS sent, coalesce(received, 0)::BIGINT AS received
      FROM s FULL OUTER JOIN r ON s.code = r.code)
SELECT code, coalesce(nullif(regexp_extract(trim(substr(code, 2)), '([A-Z-]+)([0-9]+)', 1), ''), trim(substr(code, 2))) AS city, CASE WHEN length(code) >= 10 THEN substr(code, 4, 7) ELSE code END AS key, sent, received FROM c
