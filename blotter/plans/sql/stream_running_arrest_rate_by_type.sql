-- Arrest percentage per normalised type over each incident's latest version.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), g AS (
  SELECT upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, count(*) AS n, CAST(count_if(arrest) AS BIGINT) AS a
  FROM cur WHERE primary_type IS NOT NULL GROUP BY 1
)
SELECT primary_type, CAST(n AS BIGINT) AS incidents, a AS arrests,
       CAST(CAST((20000 * a + n) // (2 * n) AS BIGINT) * 0.01 AS DECIMAL(5,2)) AS arrest_percentage
FROM g
