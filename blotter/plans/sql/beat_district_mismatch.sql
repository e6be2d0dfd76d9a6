-- Current incidents on an unknown beat or whose district is missing or differs from the beat's.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT cur.id, cur.beat, cur.district, b.district AS beat_district
FROM cur LEFT JOIN police_beats b ON cur.beat = b.beat
WHERE b.district IS NULL OR cur.district IS NULL OR cur.district <> b.district
