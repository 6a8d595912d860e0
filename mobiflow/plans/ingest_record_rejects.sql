-- ingest_record_rejects: reference statement in DuckDB SQL over the typed views.
SELECT source_file, line_no, received_at, reason, n_fields FROM typed_all WHERE reason IS NOT NULL
