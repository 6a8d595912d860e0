-- gender_share: reference statement in DuckDB SQL over the typed views.
SELECT gender, sign(count(*) / sum(count(*)) OVER ()) * ceil(abs(count(*) / sum(count(*)) OVER ()) * 1000 - 0.5) / 1000 AS share FROM typed WHERE gender IS NOT NULL GROUP BY gender
