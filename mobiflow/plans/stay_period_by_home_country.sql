-- stay_period_by_home_country: reference statement in DuckDB SQL over the typed views.
SELECT country_of_home_institution AS country, period, count(*) AS n FROM classified WHERE period IS NOT NULL GROUP BY 1, 2
