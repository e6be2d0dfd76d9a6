-- Yearly counts per normalised type with the prior year's count and the change.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, CAST(year(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, count(*) AS n
  FROM cur WHERE primary_type IS NOT NULL GROUP BY 1, 2
)
SELECT a.primary_type, a.year, CAST(a.n AS BIGINT) AS incidents, CAST(coalesce(p.n, 0) AS BIGINT) AS prior_incidents,
       CAST(a.n - coalesce(p.n, 0) AS BIGINT) AS change
FROM c a LEFT JOIN c p ON a.primary_type = p.primary_type AND p.year = a.year - 1
