-- Incidents and arrests per 0.01-degree cell inside the signed city box.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38,18)) * 100) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38,18)) * 100) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS incidents, CAST(count_if(arrest) AS BIGINT) AS arrests
FROM cur
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.9 AND -87.5
GROUP BY 1, 2
