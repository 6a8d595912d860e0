-- university_companions: reference statement in DuckDB SQL over the typed views.
WITH k AS (SELECT age, CASE WHEN length(home_institution) >= 10 THEN substr(home_institution, 4, 7) ELSE home_institution END AS hk, CASE WHEN length(host_institution) >= 10 THEN substr(host_institution, 4, 7) ELSE host_institution END AS tk FROM typed),
a AS (SELECT hk, tk FROM k WHERE age = 22 AND starts_with(hk, 'CIUDA-R') AND starts_with(tk, 'VASTERA') ORDER BY hk, tk LIMIT 1)
SELECT 'UNIVERSITY_COMPANIONS' AS label, (SELECT count(*) FROM k JOIN a ON k.hk = a.hk AND k.tk = a.tk)::BIGINT AS n
