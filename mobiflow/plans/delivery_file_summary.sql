-- delivery_file_summary: reference statement in DuckDB SQL over the typed views.
SELECT source_file, min(received_at) AS received_at,
TRY_CAST(nullif(regexp_extract(source_file, '^ay([0-9]{4})', 1), '') AS INTEGER) AS academic_year,
count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason = 'width') AS rejected_width,
count(*) FILTER (WHERE reason = 'number') AS rejected_number, count(*) FILTER (WHERE reason = 'date') AS rejected_date
FROM typed_all GROUP BY source_file
