-- open_data_table: reference statement in DuckDB SQL, detail by detail over the rows left.
WITH resolved AS (
  SELECT *,
    CASE mobility_type WHEN 'S' THEN nullif(rtrim(country_of_host_institution, ' '), '')
                       WHEN 'P' THEN nullif(rtrim(country_of_work_placement, ' '), '') END AS destination,
    CASE mobility_type WHEN 'S' THEN length_study_period WHEN 'P' THEN length_work_placement END AS stay_length,
    CASE mobility_type WHEN 'S' THEN coalesce(study_grant, 0.0) WHEN 'P' THEN coalesce(placement_grant, 0.0) END AS grant_amount
  FROM consolidated
),
left1 AS (SELECT * FROM resolved QUALIFY count(*) OVER (PARTITION BY home_institution, country_of_home_institution, destination, gender, age, study_level, mobility_type) < 5),
left2 AS (SELECT * FROM left1 QUALIFY count(*) OVER (PARTITION BY country_of_home_institution, destination, gender, age, study_level, mobility_type) < 5)
SELECT 1 AS detail, home_institution AS home_institution, country_of_home_institution, destination, gender, age AS age, study_level, mobility_type, count(*) AS students,
    CASE WHEN count(*) FILTER (stay_length > 0) >= 5 THEN avg(stay_length) FILTER (stay_length > 0) END AS mean_length,
    CASE WHEN count(grant_amount) >= 5 THEN avg(grant_amount) END AS mean_grant
  FROM resolved GROUP BY ALL HAVING count(*) >= 5
UNION ALL
SELECT 2 AS detail, CAST(NULL AS VARCHAR) AS home_institution, country_of_home_institution, destination, gender, age AS age, study_level, mobility_type, count(*) AS students,
    CASE WHEN count(*) FILTER (stay_length > 0) >= 5 THEN avg(stay_length) FILTER (stay_length > 0) END AS mean_length,
    CASE WHEN count(grant_amount) >= 5 THEN avg(grant_amount) END AS mean_grant
  FROM left1 GROUP BY ALL HAVING count(*) >= 5
UNION ALL
SELECT 3 AS detail, CAST(NULL AS VARCHAR) AS home_institution, country_of_home_institution, destination, gender, CAST(NULL AS INTEGER) AS age, study_level, mobility_type, count(*) AS students,
    CASE WHEN count(*) FILTER (stay_length > 0) >= 5 THEN avg(stay_length) FILTER (stay_length > 0) END AS mean_length,
    CASE WHEN count(grant_amount) >= 5 THEN avg(grant_amount) END AS mean_grant
  FROM left2 GROUP BY ALL HAVING count(*) >= 5
