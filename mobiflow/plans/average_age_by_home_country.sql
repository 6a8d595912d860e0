-- average_age_by_home_country: reference statement in DuckDB SQL over the typed views.
SELECT country_of_home_institution AS country, sign(avg(age)) * ceil(abs(avg(age)) * 1000 - 0.5) / 1000 AS mean_age, count(*) AS n_students FROM typed WHERE age > 0 GROUP BY 1
