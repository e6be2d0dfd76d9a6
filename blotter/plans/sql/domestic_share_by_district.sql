-- Domestic share and domestic / other arrest percentages per district over current incidents.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), g AS (
  SELECT district, count(*) AS n, CAST(count_if(domestic) AS BIGINT) AS d,
         CAST(count_if(domestic AND arrest) AS BIGINT) AS da, CAST(count_if(NOT domestic AND arrest) AS BIGINT) AS oa
  FROM cur WHERE district IS NOT NULL GROUP BY district
)
SELECT district, CAST(n AS BIGINT) AS incidents, d AS domestic,
       CAST(CAST((20000 * (d) + (n)) // (2 * (n)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) AS domestic_pct,
       CASE WHEN d > 0 THEN CAST(CAST((20000 * (da) + (d)) // (2 * (d)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS domestic_arrest_pct,
       CASE WHEN n - d > 0 THEN CAST(CAST((20000 * (oa) + (n - d)) // (2 * (n - d)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS other_arrest_pct
FROM g
