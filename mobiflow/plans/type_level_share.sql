-- type_level_share: reference statement in DuckDB SQL over the typed views.
SELECT mobility_type, study_level, sign(count(*) / sum(count(*)) OVER ()) * ceil(abs(count(*) / sum(count(*)) OVER ()) * 1000 - 0.5) / 1000 AS share FROM typed
WHERE mobility_type IS NOT NULL AND study_level IS NOT NULL GROUP BY 1, 2
