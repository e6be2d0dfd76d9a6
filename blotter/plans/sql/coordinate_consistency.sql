-- Current incidents whose location text, degrees and projected coordinates disagree.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT id, latitude, longitude, location, x_coordinate, y_coordinate,
    latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AS both_ok,
    TRY_CAST(regexp_extract(location, '^\(\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)\s*\)$', 1) AS DOUBLE) AS plat,
    TRY_CAST(regexp_extract(location, '^\(\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)\s*\)$', 2) AS DOUBLE) AS plon
  FROM cur
), i AS (
  SELECT id, latitude, longitude, location,
    CASE WHEN both_ok AND location IS NULL THEN 'location_missing'
         WHEN location IS NOT NULL AND NOT both_ok THEN 'coordinates_missing'
         WHEN both_ok AND location IS NOT NULL AND (plat IS NULL OR plon IS NULL OR abs(plat - latitude) > 1e-6 OR abs(plon - longitude) > 1e-6) THEN 'mismatch'
         WHEN latitude IS NOT NULL AND NOT isnan(latitude) AND x_coordinate = 0 AND y_coordinate = 0 THEN 'zero_projection'
    END AS issue
  FROM c
)
SELECT * FROM i WHERE issue IS NOT NULL
