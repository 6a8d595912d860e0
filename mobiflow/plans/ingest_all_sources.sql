-- ingest_all_sources: both deliveries typed and tagged by origin (DuckDB SQL).
SELECT *, 'records' AS origin FROM typed
UNION ALL
SELECT t.* EXCLUDE (n_fields, reason, raw_home_country), 'lines' AS origin FROM typed_lines t JOIN scanned s USING (source_file, line_no)
WHERE t.reason IS NULL AND s.n_fields <= 17
