-- country_companions: reference statement in DuckDB SQL over the typed views.
WITH a AS (SELECT country_of_home_institution AS h, country_of_host_institution AS t FROM typed
           WHERE age = 22 AND starts_with(substr(home_institution, 4), 'CIUDA-R') AND starts_with(substr(host_institution, 4), 'VASTERA')
           ORDER BY h, t LIMIT 1)
SELECT 'COUNTRY_COMPANIONS' AS label,
       (SELECT count(*) FROM typed JOIN a ON country_of_home_institution = a.h AND country_of_host_institution = a.t)::BIGINT AS n
