-- average_age_by_destination: reference statement in DuckDB SQL over the typed views.
SELECT destination, sign(avg(age)) * ceil(abs(avg(age)) * 1000 - 0.5) / 1000 AS mean_age, count(*) AS n_students FROM stays WHERE age > 0 AND destination IS NOT NULL GROUP BY 1
