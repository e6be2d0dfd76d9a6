-- Box edge violations over all rows and the one-percent rate test.
WITH c AS (
  SELECT count(*) AS rows,
    count_if(latitude IS NOT NULL AND NOT isnan(latitude) AND latitude < 41.6) AS lat_below,
    count_if(latitude IS NOT NULL AND NOT isnan(latitude) AND latitude > 42.1) AS lat_above,
    count_if(longitude IS NOT NULL AND NOT isnan(longitude) AND abs(longitude) < 87.5) AS lon_below,
    count_if(longitude IS NOT NULL AND NOT isnan(longitude) AND abs(longitude) > 87.9) AS lon_above,
    count_if(latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)) AS missing
  FROM crime_incidents
)
SELECT CAST(rows AS BIGINT) AS rows, CAST(lat_below AS BIGINT) AS lat_below, CAST(lat_above AS BIGINT) AS lat_above,
       CAST(lon_below AS BIGINT) AS lon_below, CAST(lon_above AS BIGINT) AS lon_above, CAST(missing AS BIGINT) AS missing,
       CASE WHEN rows > 0 THEN CAST(lat_below + lat_above + lon_below + lon_above AS DOUBLE) * 100 / rows END AS violation_pct,
       coalesce(CASE WHEN rows > 0 THEN CAST(lat_below + lat_above + lon_below + lon_above AS DOUBLE) * 100 / rows END < 1, false) AS passed
FROM c
