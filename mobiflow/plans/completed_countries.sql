-- completed_countries: reference statement in DuckDB SQL.
WITH seen AS (
  SELECT home_institution AS i, country_of_home_institution AS c FROM consolidated
  UNION ALL SELECT host_institution, country_of_host_institution FROM consolidated
),
counts AS (SELECT i, c, count(*) AS n FROM seen WHERE i NOT IN ('', '???') AND regexp_full_match(c, '[A-Z]+') GROUP BY i, c),
usual AS (SELECT i, c FROM counts QUALIFY row_number() OVER (PARTITION BY i ORDER BY n DESC, c) = 1),
filled AS (
  SELECT r.*, h.c AS home_usual, t.c AS host_usual,
    h.c IS NOT NULL AND NOT regexp_full_match(r.country_of_home_institution, '[A-Z]+') AS home_filled,
    t.c IS NOT NULL AND NOT regexp_full_match(r.country_of_host_institution, '[A-Z]+') AS host_filled
  FROM consolidated r LEFT JOIN usual h ON h.i = r.home_institution LEFT JOIN usual t ON t.i = r.host_institution
)
SELECT * EXCLUDE (home_usual, host_usual) REPLACE (
  CASE WHEN home_filled THEN home_usual ELSE country_of_home_institution END AS country_of_home_institution,
  CASE WHEN host_filled THEN host_usual ELSE country_of_host_institution END AS country_of_host_institution
) FROM filled
