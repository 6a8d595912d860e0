-- Typed split records with their reject reason (null when accepted), in DuckDB SQL.
-- An independent statement of the typing rules, used to test the Spark ingest.
SELECT
  source_file, line_no, received_at,
  coalesce(home_institution, '') AS home_institution,
  coalesce(country_of_home_institution, '') AS country_of_home_institution,
  CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN try_cast(age AS INTEGER) END AS age,
  CASE WHEN substr(coalesce(gender, ''), 1, 1) IN ('F', 'M') THEN substr(gender, 1, 1) END AS gender,
  CASE WHEN substr(coalesce(study_level, ''), 1, 1) IN ('1', '2', 'S') THEN substr(study_level, 1, 1) END AS study_level,
  CASE WHEN substr(coalesce(mobility_type, ''), 1, 1) IN ('S', 'P', 'C') THEN substr(mobility_type, 1, 1) END AS mobility_type,
  coalesce(host_institution, '') AS host_institution,
  coalesce(country_of_host_institution, '') AS country_of_host_institution,
  coalesce(country_of_work_placement, '') AS country_of_work_placement,
  d_length_study_period AS length_study_period,
  d_length_work_placement AS length_work_placement,
  dt_study_start_date AS study_start_date,
  dt_placement_start_date AS placement_start_date,
  coalesce(starts_with(taught_host_lang, 'Y'), false) AS taught_host_lang,
  coalesce(language_taught, '') AS language_taught,
  d_study_grant AS study_grant,
  d_placement_grant AS placement_grant,
  country_of_home_institution AS raw_home_country,
  n_fields,
  CASE
    WHEN n_fields < 7 THEN 'width'
    WHEN (coalesce(age, '') <> '' AND NOT coalesce(regexp_full_match(age, '[+-]?[0-9]+') AND try_cast(age AS INTEGER) IS NOT NULL, false))
      OR (coalesce(length_study_period, '') <> '' AND d_length_study_period IS NULL)
      OR (coalesce(length_work_placement, '') <> '' AND d_length_work_placement IS NULL)
      OR (coalesce(study_grant, '') <> '' AND d_study_grant IS NULL)
      OR (coalesce(placement_grant, '') <> '' AND d_placement_grant IS NULL) THEN 'number'
    WHEN bad_study_start_date OR bad_placement_start_date THEN 'date'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(replace(length_study_period, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN try_cast(replace(length_study_period, ',', '.') AS DOUBLE) END AS d_length_study_period,
    CASE WHEN regexp_full_match(replace(length_work_placement, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN try_cast(replace(length_work_placement, ',', '.') AS DOUBLE) END AS d_length_work_placement,
    CASE WHEN regexp_full_match(replace(study_grant, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN try_cast(replace(study_grant, ',', '.') AS DOUBLE) END AS d_study_grant,
    CASE WHEN regexp_full_match(replace(placement_grant, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN try_cast(replace(placement_grant, ',', '.') AS DOUBLE) END AS d_placement_grant,
    CASE length(coalesce(study_start_date, ''))
      WHEN 7 THEN CASE WHEN NOT suffix(study_start_date, '0000') THEN sd7 END
      WHEN 10 THEN sd10
      WHEN 20 THEN sd20
    END AS dt_study_start_date,
    CASE length(coalesce(placement_start_date, ''))
      WHEN 7 THEN CASE WHEN NOT suffix(placement_start_date, '0000') THEN pd7 END
      WHEN 10 THEN pd10
      WHEN 20 THEN pd20
    END AS dt_placement_start_date,
    CASE length(coalesce(study_start_date, ''))
      WHEN 7 THEN NOT suffix(study_start_date, '0000') AND sd7 IS NULL
      WHEN 20 THEN sd20 IS NULL
      ELSE false
    END AS bad_study_start_date,
    CASE length(coalesce(placement_start_date, ''))
      WHEN 7 THEN NOT suffix(placement_start_date, '0000') AND pd7 IS NULL
      WHEN 20 THEN pd20 IS NULL
      ELSE false
    END AS bad_placement_start_date
  FROM (
    SELECT *,
      (CASE WHEN home_institution IS NULL THEN 0 ELSE 1 END + CASE WHEN country_of_home_institution IS NULL THEN 0 ELSE 1 END
       + CASE WHEN age IS NULL THEN 0 ELSE 1 END + CASE WHEN gender IS NULL THEN 0 ELSE 1 END
       + CASE WHEN study_level IS NULL THEN 0 ELSE 1 END + CASE WHEN mobility_type IS NULL THEN 0 ELSE 1 END
       + CASE WHEN host_institution IS NULL THEN 0 ELSE 1 END + CASE WHEN country_of_host_institution IS NULL THEN 0 ELSE 1 END
       + CASE WHEN country_of_work_placement IS NULL THEN 0 ELSE 1 END + CASE WHEN length_study_period IS NULL THEN 0 ELSE 1 END
       + CASE WHEN length_work_placement IS NULL THEN 0 ELSE 1 END + CASE WHEN study_start_date IS NULL THEN 0 ELSE 1 END
       + CASE WHEN placement_start_date IS NULL THEN 0 ELSE 1 END + CASE WHEN taught_host_lang IS NULL THEN 0 ELSE 1 END
       + CASE WHEN language_taught IS NULL THEN 0 ELSE 1 END + CASE WHEN study_grant IS NULL THEN 0 ELSE 1 END
       + CASE WHEN placement_grant IS NULL THEN 0 ELSE 1 END)::INTEGER AS n_fields,
      CASE WHEN regexp_full_match(study_start_date, '[0-9]{2}[/-][0-9]{4}')
           THEN CAST(try_strptime(substr(study_start_date, 4, 4) || '-' || substr(study_start_date, 1, 2) || '-01', '%Y-%m-%d') AS DATE) END AS sd7,
      CASE WHEN regexp_full_match(study_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(study_start_date, 1, 4) <> '0000'
           THEN CAST(try_strptime(study_start_date, '%Y-%m-%d') AS DATE) END AS sd10,
      CASE WHEN regexp_full_match(study_start_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} ([01][0-9]|2[0-3])[.][0-5][0-9][.][0-5][0-9]')
            AND list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(study_start_date, 4, 3))) > 0
            AND substr(study_start_date, 8, 4) <> '0000'
           THEN CAST(try_strptime(substr(study_start_date, 8, 4) || '-'
                || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(study_start_date, 4, 3))) AS VARCHAR), 2, '0')
                || '-' || substr(study_start_date, 1, 2), '%Y-%m-%d') AS DATE) END AS sd20,
      CASE WHEN regexp_full_match(placement_start_date, '[0-9]{2}[/-][0-9]{4}')
           THEN CAST(try_strptime(substr(placement_start_date, 4, 4) || '-' || substr(placement_start_date, 1, 2) || '-01', '%Y-%m-%d') AS DATE) END AS pd7,
      CASE WHEN regexp_full_match(placement_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(placement_start_date, 1, 4) <> '0000'
           THEN CAST(try_strptime(placement_start_date, '%Y-%m-%d') AS DATE) END AS pd10,
      CASE WHEN regexp_full_match(placement_start_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} ([01][0-9]|2[0-3])[.][0-5][0-9][.][0-5][0-9]')
            AND list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(placement_start_date, 4, 3))) > 0
            AND substr(placement_start_date, 8, 4) <> '0000'
           THEN CAST(try_strptime(substr(placement_start_date, 8, 4) || '-'
                || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(substr(placement_start_date, 4, 3))) AS VARCHAR), 2, '0')
                || '-' || substr(placement_start_date, 1, 2), '%Y-%m-%d') AS DATE) END AS pd20
    FROM exchange_records
  )
)
