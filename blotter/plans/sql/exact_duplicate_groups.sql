-- Rows delivered more than once with every column equal.
SELECT id, updated_on, CAST(count(*) AS BIGINT) AS copies, CAST(count(*) - 1 AS BIGINT) AS extra
FROM crime_incidents GROUP BY id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, received_at HAVING count(*) > 1
