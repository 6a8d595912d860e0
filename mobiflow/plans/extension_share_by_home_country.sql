-- extension_share_by_home_country: reference statement in DuckDB SQL over the typed views.
SELECT country_of_home_institution AS country, sign(count_if(extended = 'Y') / count(*)) * ceil(abs(count_if(extended = 'Y') / count(*)) * 1000 - 0.5) / 1000 AS share_extended, count(*) AS n FROM classified GROUP BY 1
