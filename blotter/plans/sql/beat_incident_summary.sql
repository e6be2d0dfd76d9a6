-- Incidents, arrests and share of the district's incidents for every police beat.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT beat, count(*) AS n, count_if(arrest) AS a FROM cur GROUP BY beat
), j AS (
  SELECT b.beat, b.district, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents, CAST(coalesce(c.a, 0) AS BIGINT) AS arrests
  FROM police_beats b LEFT JOIN c ON b.beat = c.beat
)
SELECT beat, district, incidents, arrests,
       CASE WHEN sum(incidents) OVER (PARTITION BY district) <> 0
            THEN incidents / sum(incidents) OVER (PARTITION BY district) END AS share_of_district
FROM j
