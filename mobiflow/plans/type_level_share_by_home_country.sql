-- type_level_share_by_home_country: reference statement in DuckDB SQL over the typed views.
SELECT country_of_home_institution AS country, mobility_type, study_level,
sign(count(*) / sum(count(*)) OVER (PARTITION BY country_of_home_institution)) * ceil(abs(count(*) / sum(count(*)) OVER (PARTITION BY country_of_home_institution)) * 1000 - 0.5) / 1000 AS share
FROM typed WHERE mobility_type IS NOT NULL AND study_level IS NOT NULL GROUP BY 1, 2, 3
