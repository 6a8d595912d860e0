-- column_quality_profile: per raw field, nulls, empties, distinct values and unusable values (DuckDB SQL).
WITH cells AS (
  SELECT 'home_institution' AS field, home_institution AS value, false AS invalid FROM exchange_records
  UNION ALL
  SELECT 'country_of_home_institution' AS field, country_of_home_institution AS value, false AS invalid FROM exchange_records
  UNION ALL
  SELECT 'age' AS field, age AS value, coalesce(age, '') <> '' AND NOT coalesce(regexp_full_match(age, '[+-]?[0-9]+') AND try_cast(age AS INTEGER) IS NOT NULL, false) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'gender' AS field, gender AS value, coalesce(gender, '') <> '' AND substr(gender, 1, 1) NOT IN ('F', 'M') AS invalid FROM exchange_records
  UNION ALL
  SELECT 'study_level' AS field, study_level AS value, coalesce(study_level, '') <> '' AND substr(study_level, 1, 1) NOT IN ('1', '2', 'S') AS invalid FROM exchange_records
  UNION ALL
  SELECT 'mobility_type' AS field, mobility_type AS value, coalesce(mobility_type, '') <> '' AND substr(mobility_type, 1, 1) NOT IN ('S', 'P', 'C') AS invalid FROM exchange_records
  UNION ALL
  SELECT 'host_institution' AS field, host_institution AS value, false AS invalid FROM exchange_records
  UNION ALL
  SELECT 'country_of_host_institution' AS field, country_of_host_institution AS value, false AS invalid FROM exchange_records
  UNION ALL
  SELECT 'country_of_work_placement' AS field, country_of_work_placement AS value, false AS invalid FROM exchange_records
  UNION ALL
  SELECT 'length_study_period' AS field, length_study_period AS value, coalesce(length_study_period, '') <> '' AND NOT coalesce(regexp_full_match(replace(length_study_period, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND try_cast(replace(length_study_period, ',', '.') AS DOUBLE) IS NOT NULL, false) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'length_work_placement' AS field, length_work_placement AS value, coalesce(length_work_placement, '') <> '' AND NOT coalesce(regexp_full_match(replace(length_work_placement, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND try_cast(replace(length_work_placement, ',', '.') AS DOUBLE) IS NOT NULL, false) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'study_start_date' AS field, study_start_date AS value, coalesce(study_start_date, '') <> '' AND NOT coalesce(((length(study_start_date) = 7 AND NOT suffix(study_start_date, '0000') AND regexp_full_match(study_start_date, '[0-9]{2}[/-][0-9]{4}') AND try_strptime(substr(study_start_date, 4, 4) || '-' || substr(study_start_date, 1, 2) || '-01', '%Y-%m-%d') IS NOT NULL) OR (length(study_start_date) = 10 AND regexp_full_match(study_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(study_start_date, 1, 4) <> '0000' AND try_strptime(study_start_date, '%Y-%m-%d') IS NOT NULL) OR (length(study_start_date) = 20 AND regexp_full_match(study_start_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} ([01][0-9]|2[0-3])[.][0-5][0-9][.][0-5][0-9]') AND list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(study_start_date, 4, 3))) > 0 AND substr(study_start_date, 8, 4) <> '0000' AND try_strptime(substr(study_start_date, 8, 4) || '-' || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(study_start_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || substr(study_start_date, 1, 2), '%Y-%m-%d') IS NOT NULL)), false) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'placement_start_date' AS field, placement_start_date AS value, coalesce(placement_start_date, '') <> '' AND NOT coalesce(((length(placement_start_date) = 7 AND NOT suffix(placement_start_date, '0000') AND regexp_full_match(placement_start_date, '[0-9]{2}[/-][0-9]{4}') AND try_strptime(substr(placement_start_date, 4, 4) || '-' || substr(placement_start_date, 1, 2) || '-01', '%Y-%m-%d') IS NOT NULL) OR (length(placement_start_date) = 10 AND regexp_full_match(placement_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(placement_start_date, 1, 4) <> '0000' AND try_strptime(placement_start_date, '%Y-%m-%d') IS NOT NULL) OR (length(placement_start_date) = 20 AND regexp_full_match(placement_start_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} ([01][0-9]|2[0-3])[.][0-5][0-9][.][0-5][0-9]') AND list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(placement_start_date, 4, 3))) > 0 AND substr(placement_start_date, 8, 4) <> '0000' AND try_strptime(substr(placement_start_date, 8, 4) || '-' || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(placement_start_date, 4, 3))) AS VARCHAR), 2, '0') || '-' || substr(placement_start_date, 1, 2), '%Y-%m-%d') IS NOT NULL)), false) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'taught_host_lang' AS field, taught_host_lang AS value, coalesce(taught_host_lang, '') <> '' AND NOT (starts_with(taught_host_lang, 'Y') OR starts_with(taught_host_lang, 'N')) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'language_taught' AS field, language_taught AS value, false AS invalid FROM exchange_records
  UNION ALL
  SELECT 'study_grant' AS field, study_grant AS value, coalesce(study_grant, '') <> '' AND NOT coalesce(regexp_full_match(replace(study_grant, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND try_cast(replace(study_grant, ',', '.') AS DOUBLE) IS NOT NULL, false) AS invalid FROM exchange_records
  UNION ALL
  SELECT 'placement_grant' AS field, placement_grant AS value, coalesce(placement_grant, '') <> '' AND NOT coalesce(regexp_full_match(replace(placement_grant, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND try_cast(replace(placement_grant, ',', '.') AS DOUBLE) IS NOT NULL, false) AS invalid FROM exchange_records
)
SELECT field, count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) FILTER (WHERE value = '') AS empties,
       count(DISTINCT value) AS distinct_values, count(*) FILTER (WHERE invalid) AS invalid
FROM cells GROUP BY field
