-- unusual_grants: reference statement in DuckDB SQL.
WITH monthly AS (
  SELECT source_file, line_no, destination, mobility_type, grant_amount / stay_length AS monthly_grant
  FROM stays WHERE destination IS NOT NULL AND stay_length > 0 AND grant_amount > 0
),
usual AS (SELECT destination, mobility_type, quantile_disc(monthly_grant, 0.5) AS usual_grant FROM monthly GROUP BY 1, 2)
SELECT source_file, line_no, destination, mobility_type, monthly_grant, usual_grant FROM monthly JOIN usual USING (destination, mobility_type)
WHERE monthly_grant > 2 * usual_grant OR monthly_grant < usual_grant / 2
