-- Null count and rate per column of the raw feed; NaN counts as null for latitude and longitude.
WITH c AS (SELECT count(*) AS rows,
  count_if(id IS NULL) AS n_id,
  count_if(case_number IS NULL) AS n_case_number,
  count_if(date IS NULL) AS n_date,
  count_if(block IS NULL) AS n_block,
  count_if(iucr IS NULL) AS n_iucr,
  count_if(primary_type IS NULL) AS n_primary_type,
  count_if(description IS NULL) AS n_description,
  count_if(location_description IS NULL) AS n_location_description,
  count_if(arrest IS NULL) AS n_arrest,
  count_if(domestic IS NULL) AS n_domestic,
  count_if(beat IS NULL) AS n_beat,
  count_if(district IS NULL) AS n_district,
  count_if(ward IS NULL) AS n_ward,
  count_if(community_area IS NULL) AS n_community_area,
  count_if(fbi_code IS NULL) AS n_fbi_code,
  count_if(x_coordinate IS NULL) AS n_x_coordinate,
  count_if(y_coordinate IS NULL) AS n_y_coordinate,
  count_if(year IS NULL) AS n_year,
  count_if(updated_on IS NULL) AS n_updated_on,
  count_if(latitude IS NULL OR isnan(latitude)) AS n_latitude,
  count_if(longitude IS NULL OR isnan(longitude)) AS n_longitude,
  count_if(location IS NULL) AS n_location,
  count_if(received_at IS NULL) AS n_received_at
  FROM crime_incidents)
SELECT 'id' AS column_name, CAST(n_id AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_id / rows END AS null_rate FROM c
UNION ALL
SELECT 'case_number' AS column_name, CAST(n_case_number AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_case_number / rows END AS null_rate FROM c
UNION ALL
SELECT 'date' AS column_name, CAST(n_date AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_date / rows END AS null_rate FROM c
UNION ALL
SELECT 'block' AS column_name, CAST(n_block AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_block / rows END AS null_rate FROM c
UNION ALL
SELECT 'iucr' AS column_name, CAST(n_iucr AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_iucr / rows END AS null_rate FROM c
UNION ALL
SELECT 'primary_type' AS column_name, CAST(n_primary_type AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_primary_type / rows END AS null_rate FROM c
UNION ALL
SELECT 'description' AS column_name, CAST(n_description AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_description / rows END AS null_rate FROM c
UNION ALL
SELECT 'location_description' AS column_name, CAST(n_location_description AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_location_description / rows END AS null_rate FROM c
UNION ALL
SELECT 'arrest' AS column_name, CAST(n_arrest AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_arrest / rows END AS null_rate FROM c
UNION ALL
SELECT 'domestic' AS column_name, CAST(n_domestic AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_domestic / rows END AS null_rate FROM c
UNION ALL
SELECT 'beat' AS column_name, CAST(n_beat AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_beat / rows END AS null_rate FROM c
UNION ALL
SELECT 'district' AS column_name, CAST(n_district AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_district / rows END AS null_rate FROM c
UNION ALL
SELECT 'ward' AS column_name, CAST(n_ward AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_ward / rows END AS null_rate FROM c
UNION ALL
SELECT 'community_area' AS column_name, CAST(n_community_area AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_community_area / rows END AS null_rate FROM c
UNION ALL
SELECT 'fbi_code' AS column_name, CAST(n_fbi_code AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_fbi_code / rows END AS null_rate FROM c
UNION ALL
SELECT 'x_coordinate' AS column_name, CAST(n_x_coordinate AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_x_coordinate / rows END AS null_rate FROM c
UNION ALL
SELECT 'y_coordinate' AS column_name, CAST(n_y_coordinate AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_y_coordinate / rows END AS null_rate FROM c
UNION ALL
SELECT 'year' AS column_name, CAST(n_year AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_year / rows END AS null_rate FROM c
UNION ALL
SELECT 'updated_on' AS column_name, CAST(n_updated_on AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_updated_on / rows END AS null_rate FROM c
UNION ALL
SELECT 'latitude' AS column_name, CAST(n_latitude AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_latitude / rows END AS null_rate FROM c
UNION ALL
SELECT 'longitude' AS column_name, CAST(n_longitude AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_longitude / rows END AS null_rate FROM c
UNION ALL
SELECT 'location' AS column_name, CAST(n_location AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_location / rows END AS null_rate FROM c
UNION ALL
SELECT 'received_at' AS column_name, CAST(n_received_at AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN n_received_at / rows END AS null_rate FROM c
