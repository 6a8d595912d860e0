-- Typed rows with the stay resolved by mobility type, and its classification (DuckDB SQL).
stays AS (
  SELECT *,
    CASE mobility_type WHEN 'S' THEN nullif(rtrim(country_of_host_institution, ' '), '')
                       WHEN 'P' THEN nullif(rtrim(country_of_work_placement, ' '), '') END AS destination,
    CASE mobility_type WHEN 'S' THEN study_start_date WHEN 'P' THEN placement_start_date END AS start_date,
    CASE mobility_type WHEN 'S' THEN length_study_period WHEN 'P' THEN length_work_placement END AS stay_length,
    CASE mobility_type WHEN 'S' THEN coalesce(study_grant, 0.0) WHEN 'P' THEN coalesce(placement_grant, 0.0) END AS grant_amount,
    nullif(upper(language_taught), '') AS language
  FROM typed
),
classified AS (
  SELECT *,
    CASE WHEN stay_length >= 7 THEN 'F'
         WHEN start_date IS NULL THEN NULL
         WHEN month(start_date) > 6 AND stay_length > 0 THEN '1'
         WHEN month(start_date) > 6 THEN 'F'
         ELSE '2' END AS period,
    CASE WHEN stay_length >= 7 AND month(start_date) > 6 THEN 'Y' ELSE 'N' END AS extended
  FROM stays
)
