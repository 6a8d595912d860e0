-- filter_cohort: reference statement in DuckDB SQL over the typed views.
SELECT * FROM typed WHERE country_of_home_institution = 'ES' AND mobility_type = 'S'
