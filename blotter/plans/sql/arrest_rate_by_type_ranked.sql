-- Arrest percentage per primary type over the cleaned fact rows, highest unrounded rate first.
WITH fact AS (
  WITH loaded AS (
    SELECT id, case_number, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS date, block, iucr, primary_type,
           description, location_description, arrest, domestic, district, fbi_code, x_coordinate,
           y_coordinate, year, latitude, longitude
    FROM crime_incidents
  ), feat AS (
    SELECT *, CAST(month(date) AS INTEGER) AS month, dayname(date) AS day, CAST(hour(date) AS INTEGER) AS hour
    FROM loaded
  )
  SELECT DISTINCT * FROM feat
  WHERE id IS NOT NULL AND case_number IS NOT NULL AND date IS NOT NULL AND block IS NOT NULL
    AND iucr IS NOT NULL AND primary_type IS NOT NULL AND description IS NOT NULL
    AND location_description IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL
    AND district IS NOT NULL AND fbi_code IS NOT NULL AND x_coordinate IS NOT NULL
    AND y_coordinate IS NOT NULL AND year IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN 41.6 AND 42.1 AND abs(longitude) BETWEEN 87.5 AND 87.9
)
SELECT primary_type,
       CAST(CAST((20000 * count_if(arrest) + count(*)) // (2 * count(*)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) AS arrest_percentage
FROM fact GROUP BY primary_type ORDER BY avg(CAST(arrest AS INTEGER)) DESC, primary_type
