-- language_counts_by_destination: reference statement in DuckDB SQL over the typed views.
SELECT destination, language, count(*) AS n FROM stays WHERE destination IS NOT NULL AND language IS NOT NULL GROUP BY 1, 2
