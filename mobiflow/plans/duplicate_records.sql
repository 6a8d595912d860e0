-- duplicate_records: reference statement in DuckDB SQL over the typed views.
SELECT home_institution, country_of_home_institution, age, gender, study_level, mobility_type, host_institution, country_of_host_institution, country_of_work_placement, length_study_period, length_work_placement, study_start_date, placement_start_date, taught_host_lang, language_taught, study_grant, placement_grant, count(*) AS copies, count(DISTINCT source_file) AS files
FROM typed GROUP BY ALL HAVING count(*) > 1
