-- Five most frequent location descriptions per normalised primary type.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, location_description, count(*) AS n FROM cur
  WHERE primary_type IS NOT NULL AND location_description IS NOT NULL GROUP BY 1, 2
), r AS (SELECT primary_type, CAST(row_number() OVER (PARTITION BY primary_type ORDER BY n DESC, location_description COLLATE "C") AS INTEGER) AS rank, location_description, n FROM c)
SELECT primary_type, rank, location_description, CAST(n AS BIGINT) AS incidents FROM r WHERE rank <= 5
