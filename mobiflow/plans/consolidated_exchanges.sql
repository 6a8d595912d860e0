-- consolidated_exchanges: reference statement in DuckDB SQL.
SELECT * FROM consolidated
