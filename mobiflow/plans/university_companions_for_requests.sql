-- university_companions_for_requests: university companions answered for every request (DuckDB SQL).
WITH keyed AS (SELECT age, CASE WHEN length(home_institution) >= 10 THEN substr(home_institution, 4, 7) ELSE home_institution END AS hk, CASE WHEN length(host_institution) >= 10 THEN substr(host_institution, 4, 7) ELSE host_institution END AS tk FROM typed),
m AS (
  SELECT r.request_id, t.hk, t.tk, row_number() OVER (PARTITION BY r.request_id ORDER BY t.hk, t.tk) AS k
  FROM companion_requests r JOIN keyed t
    ON t.age = r.age AND starts_with(t.hk, r.home_code) AND starts_with(t.tk, r.host_code)),
counts AS (SELECT hk, tk, count(*) AS n FROM keyed GROUP BY 1, 2)
SELECT r.request_id, coalesce(counts.n, 0)::BIGINT AS n
FROM companion_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.k = 1
LEFT JOIN counts ON counts.hk = m.hk AND counts.tk = m.tk
