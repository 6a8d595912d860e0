-- scan_exchange_lines: legacy lines split into the 17 text fields, in DuckDB SQL.
WITH l AS (
  SELECT source_file, line_no, received_at,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS raw_line
  FROM exchange_lines),
k AS (
  SELECT *, string_split(regexp_replace(raw_line, ';+$', ''), ';') AS p FROM l
  WHERE raw_line <> '' AND NOT starts_with(raw_line, 'HOMEINSTITUTION'))
SELECT source_file, line_no, received_at, raw_line, len(p)::INTEGER AS n_fields,
  p[1] AS home_institution,
  p[2] AS country_of_home_institution,
  p[3] AS age,
  p[4] AS gender,
  p[5] AS study_level,
  p[6] AS mobility_type,
  p[7] AS host_institution,
  p[8] AS country_of_host_institution,
  p[9] AS country_of_work_placement,
  p[10] AS length_study_period,
  p[11] AS length_work_placement,
  p[12] AS study_start_date,
  p[13] AS placement_start_date,
  p[14] AS taught_host_lang,
  p[15] AS language_taught,
  p[16] AS study_grant,
  p[17] AS placement_grant
FROM k
