-- record_labels: reference statement in DuckDB SQL over the typed views.
SELECT source_file, line_no,
CASE gender WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' END AS gender_label,
CASE study_level WHEN '1' THEN 'FIRST' WHEN '2' THEN 'SECOND' WHEN 'S' THEN 'SUPERIOR' END AS level_label,
CASE mobility_type WHEN 'S' THEN 'STUDY' WHEN 'P' THEN 'PLACEMENT' WHEN 'C' THEN 'OTHER' END AS type_label FROM typed
