-- Rows of both deliveries without lines loaded again and records sent again (DuckDB SQL).
SELECT * FROM (SELECT DISTINCT * FROM everything) e
WHERE NOT ends_with(e.source_file, '_r.csv') OR NOT EXISTS (
  SELECT 1 FROM everything o WHERE NOT ends_with(o.source_file, '_r.csv')
  AND o.home_institution IS NOT DISTINCT FROM e.home_institution
  AND o.country_of_home_institution IS NOT DISTINCT FROM e.country_of_home_institution
  AND o.age IS NOT DISTINCT FROM e.age
  AND o.gender IS NOT DISTINCT FROM e.gender
  AND o.study_level IS NOT DISTINCT FROM e.study_level
  AND o.mobility_type IS NOT DISTINCT FROM e.mobility_type
  AND o.host_institution IS NOT DISTINCT FROM e.host_institution
  AND o.country_of_host_institution IS NOT DISTINCT FROM e.country_of_host_institution
  AND o.country_of_work_placement IS NOT DISTINCT FROM e.country_of_work_placement
  AND o.length_study_period IS NOT DISTINCT FROM e.length_study_period
  AND o.length_work_placement IS NOT DISTINCT FROM e.length_work_placement
  AND o.study_start_date IS NOT DISTINCT FROM e.study_start_date
  AND o.placement_start_date IS NOT DISTINCT FROM e.placement_start_date
  AND o.taught_host_lang IS NOT DISTINCT FROM e.taught_host_lang
  AND o.language_taught IS NOT DISTINCT FROM e.language_taught
  AND o.study_grant IS NOT DISTINCT FROM e.study_grant
  AND o.placement_grant IS NOT DISTINCT FROM e.placement_grant)
