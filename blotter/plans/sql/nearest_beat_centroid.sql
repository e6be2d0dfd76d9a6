-- For each located current incident, the beat with the nearest centroid and its distance.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), d AS (
  SELECT cur.id, cur.beat AS rec, b.beat,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.centroid_latitude) - radians(cur.latitude)) / 2), 2)
      + cos(radians(cur.latitude)) * cos(radians(b.centroid_latitude)) * pow(sin((radians(b.centroid_longitude) - radians(cur.longitude)) / 2), 2)))) AS dist
  FROM cur, police_beats b
  WHERE cur.latitude IS NOT NULL AND cur.longitude IS NOT NULL AND NOT isnan(cur.latitude) AND NOT isnan(cur.longitude)
)
SELECT id, beat AS nearest_beat, dist AS distance_m, coalesce(beat = rec, false) AS matches_beat
FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, beat) = 1
