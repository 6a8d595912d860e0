-- partnership_periods: reference statement in DuckDB SQL; a run of years keeps the year less its rank.
WITH years AS (
  SELECT home_institution, host_institution, CASE WHEN month(d) >= 9 THEN year(d) ELSE year(d) - 1 END AS y, count(*) AS n
  FROM (SELECT *, CASE mobility_type WHEN 'S' THEN study_start_date WHEN 'P' THEN placement_start_date END AS d FROM consolidated)
  WHERE d IS NOT NULL AND home_institution NOT IN ('', '???') AND host_institution NOT IN ('', '???') GROUP BY ALL
),
runs AS (SELECT *, y - row_number() OVER (PARTITION BY home_institution, host_institution ORDER BY y) AS run FROM years),
periods AS (
  SELECT home_institution, host_institution, min(y) AS first_year, max(y) AS last_year, sum(n) AS exchanges
  FROM runs GROUP BY home_institution, host_institution, run
)
SELECT *, first_year - 1 - lag(last_year) OVER (PARTITION BY home_institution, host_institution ORDER BY first_year) AS idle_years
FROM periods
