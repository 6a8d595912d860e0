-- average_grant: reference statement in DuckDB SQL over the typed views.
SELECT 'EU' AS label, sign(avg(grant_amount)) * ceil(abs(avg(grant_amount)) * 100 - 0.5) / 100 AS mean FROM stays WHERE mobility_type IN ('S', 'P')
