-- flows_by_country_pair: reference statement in DuckDB SQL over the typed views.
SELECT country_of_home_institution AS country, destination, count(*) AS n FROM stays WHERE destination IS NOT NULL GROUP BY 1, 2
