-- received_by_country: reference statement in DuckDB SQL over the typed views.
SELECT country_of_host_institution AS country, count(*) AS n FROM typed GROUP BY 1
