-- exchanges_by_academic_year: reference statement in DuckDB SQL over the typed views.
SELECT country_of_home_institution AS country,
CAST(CASE WHEN month(start_date) >= 9 THEN year(start_date) ELSE year(start_date) - 1 END AS INTEGER) AS academic_year, count(*) AS n
FROM stays WHERE start_date IS NOT NULL GROUP BY 1, 2
