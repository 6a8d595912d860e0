-- starts_by_month: rows per destination and first day of the stay's start month (DuckDB SQL).
SELECT destination, CAST(date_trunc('month', start_date) AS DATE) AS window_start, count(*) AS n
FROM stays WHERE destination IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
