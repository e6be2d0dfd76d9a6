-- Counters of the cleaning chain: null cells, rows with nulls, duplicates, out-of-box rows.
WITH loaded AS (
  SELECT id, case_number, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS date, block, iucr, primary_type,
         description, location_description, arrest, domestic, district, fbi_code, x_coordinate,
         y_coordinate, year, latitude, longitude
  FROM crime_incidents
), feat AS (
  SELECT *, CAST(month(date) AS INTEGER) AS month, dayname(date) AS day, CAST(hour(date) AS INTEGER) AS hour
  FROM loaded
), nn AS (
  SELECT *, CAST(id IS NULL AS INTEGER) + CAST(case_number IS NULL AS INTEGER) + CAST(date IS NULL AS INTEGER) + CAST(block IS NULL AS INTEGER) + CAST(iucr IS NULL AS INTEGER) + CAST(primary_type IS NULL AS INTEGER) + CAST(description IS NULL AS INTEGER) + CAST(location_description IS NULL AS INTEGER) + CAST(arrest IS NULL AS INTEGER) + CAST(domestic IS NULL AS INTEGER) + CAST(district IS NULL AS INTEGER) + CAST(fbi_code IS NULL AS INTEGER) + CAST(x_coordinate IS NULL AS INTEGER) + CAST(y_coordinate IS NULL AS INTEGER) + CAST(year IS NULL AS INTEGER) + CAST(latitude IS NULL OR isnan(latitude) AS INTEGER) + CAST(longitude IS NULL OR isnan(longitude) AS INTEGER) + CAST(month IS NULL AS INTEGER) + CAST(day IS NULL AS INTEGER) + CAST(hour IS NULL AS INTEGER) + 0 AS nulls FROM feat
), clean AS (
  SELECT DISTINCT * EXCLUDE (nulls) FROM nn WHERE nulls = 0
)
SELECT CAST((SELECT count(*) FROM nn) AS BIGINT) AS rows_in,
       CAST((SELECT coalesce(sum(nulls), 0) FROM nn) AS BIGINT) AS nulls_dropped,
       CAST((SELECT count_if(nulls > 0) FROM nn) AS BIGINT) AS rows_with_nulls,
       CAST((SELECT count_if(nulls = 0) FROM nn) - (SELECT count(*) FROM clean) AS BIGINT) AS duplicates_dropped,
       20 AS columns_standardized,
       CAST((SELECT count_if(NOT (latitude BETWEEN 41.6 AND 42.1 AND abs(longitude) BETWEEN 87.5 AND 87.9)) FROM clean) AS BIGINT) AS out_of_bounds_dropped,
       CAST((SELECT count_if(latitude BETWEEN 41.6 AND 42.1 AND abs(longitude) BETWEEN 87.5 AND 87.9) FROM clean) AS BIGINT) AS rows_out
