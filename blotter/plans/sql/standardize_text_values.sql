-- Stripped, title-cased descriptive text of each current incident.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT id,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(block, '^\s+|\s+$', '', 'g'), '([A-Za-z]+|[^A-Za-z]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS block,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(primary_type, '^\s+|\s+$', '', 'g'), '([A-Za-z]+|[^A-Za-z]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS primary_type,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(description, '^\s+|\s+$', '', 'g'), '([A-Za-z]+|[^A-Za-z]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS description,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(location_description, '^\s+|\s+$', '', 'g'), '([A-Za-z]+|[^A-Za-z]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS location_description
FROM cur
