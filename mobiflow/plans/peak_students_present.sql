-- peak_students_present: reference statement in DuckDB SQL, one row for each month of each stay.
WITH present AS (
  SELECT host_institution,
    unnest(range(12 * year(start_date) + month(start_date) - 1,
                 12 * year(start_date) + month(start_date) - 1 + CAST(ceil(stay_length) AS BIGINT))) AS m
  FROM stays WHERE mobility_type = 'S' AND host_institution != '' AND start_date IS NOT NULL AND stay_length > 0
),
months AS (SELECT host_institution, m, count(*) AS n FROM present GROUP BY ALL),
best AS (SELECT * FROM months QUALIFY row_number() OVER (PARTITION BY host_institution ORDER BY n DESC, m) = 1)
SELECT b.host_institution, s.students, b.n AS peak, make_date(b.m // 12, b.m % 12 + 1, 1) AS peak_month
FROM best b JOIN (
  SELECT host_institution, count(*) AS students FROM stays
  WHERE mobility_type = 'S' AND host_institution != '' AND start_date IS NOT NULL AND stay_length > 0 GROUP BY 1
) s USING (host_institution)
