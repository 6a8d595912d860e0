-- companions_for_requests: country companions answered for every request (DuckDB SQL).
WITH m AS (
  SELECT r.request_id, t.country_of_home_institution AS h, t.country_of_host_institution AS c,
         row_number() OVER (PARTITION BY r.request_id ORDER BY t.country_of_home_institution, t.country_of_host_institution) AS k
  FROM companion_requests r JOIN typed t
    ON t.age = r.age AND starts_with(substr(t.home_institution, 4), r.home_code)
   AND starts_with(substr(t.host_institution, 4), r.host_code)),
counts AS (SELECT country_of_home_institution AS h, country_of_host_institution AS c, count(*) AS n FROM typed GROUP BY 1, 2)
SELECT r.request_id, coalesce(counts.n, 0)::BIGINT AS n
FROM companion_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.k = 1
LEFT JOIN counts ON counts.h = m.h AND counts.c = m.c
