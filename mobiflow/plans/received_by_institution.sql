-- received_by_institution: reference statement in DuckDB SQL over the typed views.
SELECT coalesce(nullif(regexp_extract(trim(substr(host_institution, 2)), '([A-Z-]+)([0-9]+)', 1), ''), trim(substr(host_institution, 2))) AS institution, count(*) AS n FROM typed
WHERE country_of_host_institution = 'ES' AND starts_with(host_institution, 'E') GROUP BY 1
