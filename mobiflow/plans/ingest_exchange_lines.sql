-- ingest_exchange_lines: accepted legacy lines typed like split records (DuckDB SQL over typed_lines).
SELECT t.* EXCLUDE (n_fields, reason, raw_home_country) FROM typed_lines t JOIN scanned s USING (source_file, line_no)
WHERE t.reason IS NULL AND s.n_fields <= 17
