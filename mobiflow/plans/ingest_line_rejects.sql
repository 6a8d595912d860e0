-- ingest_line_rejects: legacy lines neither skipped nor accepted, with the reason (DuckDB SQL over typed_lines).
SELECT s.source_file, s.line_no, s.raw_line, s.n_fields,
       CASE WHEN s.n_fields < 7 OR s.n_fields > 17 THEN 'width' ELSE t.reason END AS reason
FROM typed_lines t JOIN scanned s USING (source_file, line_no)
WHERE s.n_fields > 17 OR t.reason IS NOT NULL
