-- Incidents, arrests and exact arrest percentage per community area and event year over current incidents.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), g AS (
  SELECT community_area, CAST(year(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
         count(*) AS n, CAST(count_if(arrest) AS BIGINT) AS a
  FROM cur GROUP BY ALL
)
SELECT community_area, year, CAST(n AS BIGINT) AS incidents, a AS arrests,
       CAST(CAST((20000 * a + n) // (2 * n) AS BIGINT) * 0.01 AS DECIMAL(5,2)) AS arrest_percentage
FROM g
