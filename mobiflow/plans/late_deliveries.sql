-- late_deliveries: files and rows per claimed academic year, and those that arrived after it ended (DuckDB SQL).
WITH f AS (SELECT source_file, min(received_at) AS received_at, count(*) AS rows FROM exchange_records GROUP BY 1),
d AS (SELECT *, TRY_CAST(nullif(regexp_extract(source_file, '^ay([0-9]{4})', 1), '') AS INTEGER) AS academic_year FROM f)
SELECT academic_year, count(*) AS files, sum(rows)::BIGINT AS rows,
       count(*) FILTER (WHERE received_at >= make_timestamptz(academic_year + 1, 9, 1, 0, 0, 0, 'UTC')) AS late_files,
       coalesce(sum(rows) FILTER (WHERE received_at >= make_timestamptz(academic_year + 1, 9, 1, 0, 0, 0, 'UTC')), 0)::BIGINT AS late_rows
FROM d WHERE academic_year IS NOT NULL GROUP BY 1
