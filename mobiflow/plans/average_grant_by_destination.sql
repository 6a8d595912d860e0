-- average_grant_by_destination: reference statement in DuckDB SQL over the typed views.
SELECT destination, sign(avg(grant_amount)) * ceil(abs(avg(grant_amount)) * 100 - 0.5) / 100 AS mean_grant, count(*) AS n_stays FROM stays WHERE mobility_type IN ('S', 'P') AND destination IS NOT NULL GROUP BY 1
