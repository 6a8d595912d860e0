-- arrivals_by_day: records received per UTC day and home country as written, accepted and refused (DuckDB SQL).
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, raw_home_country AS country, count(*) AS rows,
       count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM typed_all GROUP BY 1, 2
