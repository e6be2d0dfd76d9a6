-- Non-null count, exact distinct values and text lengths per column of the raw feed.
SELECT 'id' AS column_name, CAST(count(id) AS BIGINT) AS non_null, CAST(count(DISTINCT id) AS BIGINT) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crime_incidents
UNION ALL
SELECT 'case_number', CAST(count(case_number) AS BIGINT), CAST(count(DISTINCT case_number) AS BIGINT), CAST(min(length(case_number)) AS INTEGER), CAST(max(length(case_number)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'date', CAST(count(date) AS BIGINT), CAST(count(DISTINCT date) AS BIGINT), CAST(min(length(date)) AS INTEGER), CAST(max(length(date)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'block', CAST(count(block) AS BIGINT), CAST(count(DISTINCT block) AS BIGINT), CAST(min(length(block)) AS INTEGER), CAST(max(length(block)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'iucr', CAST(count(iucr) AS BIGINT), CAST(count(DISTINCT iucr) AS BIGINT), CAST(min(length(iucr)) AS INTEGER), CAST(max(length(iucr)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'primary_type', CAST(count(primary_type) AS BIGINT), CAST(count(DISTINCT primary_type) AS BIGINT), CAST(min(length(primary_type)) AS INTEGER), CAST(max(length(primary_type)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'description', CAST(count(description) AS BIGINT), CAST(count(DISTINCT description) AS BIGINT), CAST(min(length(description)) AS INTEGER), CAST(max(length(description)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'location_description', CAST(count(location_description) AS BIGINT), CAST(count(DISTINCT location_description) AS BIGINT), CAST(min(length(location_description)) AS INTEGER), CAST(max(length(location_description)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'arrest', CAST(count(arrest) AS BIGINT), CAST(count(DISTINCT arrest) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'domestic', CAST(count(domestic) AS BIGINT), CAST(count(DISTINCT domestic) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'beat', CAST(count(beat) AS BIGINT), CAST(count(DISTINCT beat) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'district', CAST(count(district) AS BIGINT), CAST(count(DISTINCT district) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'ward', CAST(count(ward) AS BIGINT), CAST(count(DISTINCT ward) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'community_area', CAST(count(community_area) AS BIGINT), CAST(count(DISTINCT community_area) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'fbi_code', CAST(count(fbi_code) AS BIGINT), CAST(count(DISTINCT fbi_code) AS BIGINT), CAST(min(length(fbi_code)) AS INTEGER), CAST(max(length(fbi_code)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'x_coordinate', CAST(count(x_coordinate) AS BIGINT), CAST(count(DISTINCT x_coordinate) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'y_coordinate', CAST(count(y_coordinate) AS BIGINT), CAST(count(DISTINCT y_coordinate) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'year', CAST(count(year) AS BIGINT), CAST(count(DISTINCT year) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'updated_on', CAST(count(updated_on) AS BIGINT), CAST(count(DISTINCT updated_on) AS BIGINT), CAST(min(length(updated_on)) AS INTEGER), CAST(max(length(updated_on)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(latitude) FILTER (WHERE NOT isnan(latitude)) AS BIGINT) AS non_null, CAST(count(DISTINCT latitude) FILTER (WHERE NOT isnan(latitude)) AS BIGINT) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crime_incidents
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(longitude) FILTER (WHERE NOT isnan(longitude)) AS BIGINT) AS non_null, CAST(count(DISTINCT longitude) FILTER (WHERE NOT isnan(longitude)) AS BIGINT) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crime_incidents
UNION ALL
SELECT 'location', CAST(count(location) AS BIGINT), CAST(count(DISTINCT location) AS BIGINT), CAST(min(length(location)) AS INTEGER), CAST(max(length(location)) AS INTEGER) FROM crime_incidents
UNION ALL
SELECT 'received_at', CAST(count(received_at) AS BIGINT), CAST(count(DISTINCT received_at) AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM crime_incidents
