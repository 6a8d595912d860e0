-- resolve_stay: reference statement in DuckDB SQL over the typed views.
SELECT source_file, line_no, mobility_type, destination, start_date, stay_length, grant_amount FROM stays
