-- received_by_institution_all: reference statement in DuckDB SQL over the typed views.
SELECT country_of_host_institution AS country, coalesce(nullif(regexp_extract(trim(substr(host_institution, 2)), '([A-Z-]+)([0-9]+)', 1), ''), trim(substr(host_institution, 2))) AS institution, count(*) AS n FROM typed WHERE host_institution <> '' GROUP BY 1, 2
