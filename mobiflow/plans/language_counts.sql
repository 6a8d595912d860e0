-- language_counts: reference statement in DuckDB SQL over the typed views.
SELECT language, count(*) AS n FROM stays WHERE language IS NOT NULL GROUP BY 1
