-- Exact distinct normalised blocks per district, the target of the approximate count.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT district, CAST(count(DISTINCT upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS BIGINT) AS approx_blocks FROM cur WHERE district IS NOT NULL GROUP BY district
