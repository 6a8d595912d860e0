-- language_training_rate: reference statement in DuckDB SQL over the typed views.
SELECT language, sign(count_if(taught_host_lang) / count(*)) * ceil(abs(count_if(taught_host_lang) / count(*)) * 1000 - 0.5) / 1000 AS rate FROM stays WHERE language = 'EN' GROUP BY 1
