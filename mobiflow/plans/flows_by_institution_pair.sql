-- flows_by_institution_pair: reference statement in DuckDB SQL over the typed views.
SELECT home_institution, host_institution, count(*) AS n FROM typed WHERE home_institution <> '' AND host_institution <> '' GROUP BY 1, 2
