-- extension_share: reference statement in DuckDB SQL over the typed views.
SELECT extended, sign(count(*) / sum(count(*)) OVER ()) * ceil(abs(count(*) / sum(count(*)) OVER ()) * 1000 - 0.5) / 1000 AS share FROM classified GROUP BY 1
