-- country_code_anomalies: reference statement in DuckDB SQL over the typed views.
SELECT "column", value, count(*) AS n FROM (
  SELECT 'country_of_home_institution' AS "column", country_of_home_institution AS value FROM typed
  UNION ALL SELECT 'country_of_host_institution', country_of_host_institution FROM typed
  UNION ALL SELECT 'country_of_work_placement', country_of_work_placement FROM typed)
WHERE NOT regexp_full_match(value, '[A-Z]+') GROUP BY 1, 2
