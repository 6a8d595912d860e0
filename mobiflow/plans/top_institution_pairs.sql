-- top_institution_pairs: reference statement in DuckDB SQL over the typed views.
WITH c AS (SELECT country_of_home_institution AS country, home_institution, host_institution, count(*) AS n FROM typed
           WHERE home_institution <> '' AND host_institution <> '' GROUP BY 1, 2, 3)
SELECT country, home_institution, host_institution, n, rank() OVER (PARTITION BY country ORDER BY n DESC)::INTEGER AS rank FROM c
QUALIFY rank() OVER (PARTITION BY country ORDER BY n DESC) <= 10
