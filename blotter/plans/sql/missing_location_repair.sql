-- Missing coordinates of current incidents, filled with the lower median of their block.
WITH cur AS (
  SELECT id, upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k,
    CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude, CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude, x_coordinate, y_coordinate
  FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), med AS (
  SELECT k, count(*) AS donors, quantile_disc(latitude, 0.5) AS la, quantile_disc(longitude, 0.5) AS lo,
    quantile_disc(x_coordinate, 0.5) AS x, quantile_disc(y_coordinate, 0.5) AS y
  FROM cur WHERE latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.9 AND -87.5
    AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND NOT (x_coordinate = 0 AND y_coordinate = 0)
  GROUP BY k
)
SELECT id, coalesce(latitude, la) AS latitude, coalesce(longitude, lo) AS longitude, coalesce(x_coordinate, x) AS x_coordinate,
  coalesce(y_coordinate, y) AS y_coordinate, coalesce(donors, 0) AS donors
FROM cur LEFT JOIN med USING (k)
WHERE latitude IS NULL OR longitude IS NULL OR x_coordinate IS NULL OR y_coordinate IS NULL
