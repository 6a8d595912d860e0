-- stay_classification: reference statement in DuckDB SQL over the typed views.
SELECT source_file, line_no, period, extended FROM classified
