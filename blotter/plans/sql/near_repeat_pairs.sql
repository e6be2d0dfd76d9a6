-- Same-type located current incidents within 200 m and 168 hours of each other.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), p AS (
  SELECT id, upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, latitude, longitude, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS t FROM cur
  WHERE primary_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.9 AND -87.5
), c AS (
  SELECT a.id AS id_a, b.id AS id_b, a.primary_type, abs(epoch_us(b.t - a.t)) / 3600000000.0 AS hours_apart,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS meters_apart
  FROM p a JOIN p b ON a.primary_type = b.primary_type AND a.id < b.id AND abs(a.latitude - b.latitude) < 0.01
)
SELECT * FROM c WHERE hours_apart <= 168 AND meters_apart <= 200
