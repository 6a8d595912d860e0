-- average_age: reference statement in DuckDB SQL over the typed views.
SELECT 'AGE' AS label, sign(avg(age)) * ceil(abs(avg(age)) * 1000 - 0.5) / 1000 AS mean FROM typed WHERE age > 0
