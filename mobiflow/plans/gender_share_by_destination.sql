-- gender_share_by_destination: reference statement in DuckDB SQL over the typed views.
SELECT destination, sign(count_if(gender = 'F') / count(*)) * ceil(abs(count_if(gender = 'F') / count(*)) * 1000 - 0.5) / 1000 AS female_share, sign(count_if(gender = 'M') / count(*)) * ceil(abs(count_if(gender = 'M') / count(*)) * 1000 - 0.5) / 1000 AS male_share,
count(*) AS n_known FROM stays WHERE gender IS NOT NULL AND destination IS NOT NULL GROUP BY 1
