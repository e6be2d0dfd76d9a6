-- Per police beat: current incidents and those whose ward or community area disagrees with the beat table.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), g AS (
  SELECT b.beat, count(cur.id) AS n,
         count_if(cur.id IS NOT NULL AND (cur.ward IS NULL OR cur.ward <> b.ward)) AS w,
         count_if(cur.id IS NOT NULL AND (cur.community_area IS NULL OR cur.community_area <> b.community_area)) AS c
  FROM police_beats b LEFT JOIN cur ON cur.beat = b.beat GROUP BY b.beat
)
SELECT beat, CAST(n AS BIGINT) AS incidents, CAST(w AS BIGINT) AS ward_mismatches, CAST(c AS BIGINT) AS area_mismatches,
       CASE WHEN n <> 0 THEN w / n END AS ward_mismatch_share
FROM g
