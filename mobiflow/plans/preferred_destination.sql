-- preferred_destination: reference statement in DuckDB SQL over the typed views.
WITH f AS (SELECT country_of_home_institution AS country, destination, count(*) AS n FROM stays
           WHERE destination IS NOT NULL GROUP BY 1, 2)
SELECT country, destination, n FROM f QUALIFY rank() OVER (PARTITION BY country ORDER BY n DESC) = 1
