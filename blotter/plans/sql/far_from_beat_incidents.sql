-- Located current incidents more than 3 km from their beat's centroid.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), d AS (
  SELECT cur.id, cur.beat,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.centroid_latitude) - radians(cur.latitude)) / 2), 2)
      + cos(radians(cur.latitude)) * cos(radians(b.centroid_latitude)) * pow(sin((radians(b.centroid_longitude) - radians(cur.longitude)) / 2), 2)))) AS distance_m
  FROM cur JOIN police_beats b ON cur.beat = b.beat
  WHERE cur.latitude IS NOT NULL AND cur.longitude IS NOT NULL AND NOT isnan(cur.latitude) AND NOT isnan(cur.longitude)
)
SELECT * FROM d WHERE distance_m > 3000
