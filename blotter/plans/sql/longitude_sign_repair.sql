-- Longitudes recorded east negated, with the signed city box test afterwards.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), f AS (
  SELECT id, latitude, CASE WHEN longitude BETWEEN 87.5 AND 87.9 THEN -longitude ELSE longitude END AS longitude_fixed,
         longitude BETWEEN 87.5 AND 87.9 AS repaired
  FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)
SELECT id, latitude, longitude_fixed, repaired,
       latitude BETWEEN 41.6 AND 42.1 AND longitude_fixed BETWEEN -87.9 AND -87.5 AS inside
FROM f
