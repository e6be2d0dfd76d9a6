-- Current incidents whose nearest beat centroid is that of another beat of the same district.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), d AS (
  SELECT cur.id, cur.beat AS own, b.beat, b.district,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.centroid_latitude) - radians(cur.latitude)) / 2), 2)
      + cos(radians(cur.latitude)) * cos(radians(b.centroid_latitude)) * pow(sin((radians(b.centroid_longitude) - radians(cur.longitude)) / 2), 2)))) AS dist
  FROM cur, police_beats b
  WHERE cur.latitude IS NOT NULL AND cur.longitude IS NOT NULL AND NOT isnan(cur.latitude) AND NOT isnan(cur.longitude)
), nearest AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, beat) = 1)
SELECT d.id, d.beat, n.beat AS nearest_beat, d.district, d.dist AS beat_distance_m, n.dist AS nearest_distance_m
FROM d JOIN nearest n ON n.id = d.id WHERE d.beat = d.own AND n.dist < d.dist AND n.district = d.district
