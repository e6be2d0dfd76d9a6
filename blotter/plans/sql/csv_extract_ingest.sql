-- Typed incident rows of the landed extract lines, columns bound by header name.
WITH h AS (
  SELECT file_name,
    list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:"[^"]*(?:""[^"]*)*")?[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) AS header
  FROM extract_lines WHERE line_number = 1
), d AS (
  SELECT l.file_name, l.line_number, l.line, h.header, regexp_replace(l.line, '\r$', '') AS text
  FROM extract_lines l LEFT JOIN h ON l.file_name = h.file_name WHERE l.line_number > 1
), f AS (
  SELECT *, list_transform(regexp_extract_all(',' || text, ',((?:"[^"]*(?:""[^"]*)*")?[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM d
), r AS (
  SELECT file_name, line_number, line, header, text, fields,
    CASE WHEN list_position(header, 'ID') > 0 AND fields[list_position(header, 'ID')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'ID')] END AS r_id,
    CASE WHEN list_position(header, 'Case Number') > 0 AND fields[list_position(header, 'Case Number')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Case Number')] END AS r_case_number,
    CASE WHEN list_position(header, 'Date') > 0 AND fields[list_position(header, 'Date')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Date')] END AS r_date,
    CASE WHEN list_position(header, 'Block') > 0 AND fields[list_position(header, 'Block')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Block')] END AS r_block,
    CASE WHEN list_position(header, 'IUCR') > 0 AND fields[list_position(header, 'IUCR')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'IUCR')] END AS r_iucr,
    CASE WHEN list_position(header, 'Primary Type') > 0 AND fields[list_position(header, 'Primary Type')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Primary Type')] END AS r_primary_type,
    CASE WHEN list_position(header, 'Description') > 0 AND fields[list_position(header, 'Description')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Description')] END AS r_description,
    CASE WHEN list_position(header, 'Location Description') > 0 AND fields[list_position(header, 'Location Description')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Location Description')] END AS r_location_description,
    CASE WHEN list_position(header, 'Arrest') > 0 AND fields[list_position(header, 'Arrest')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Arrest')] END AS r_arrest,
    CASE WHEN list_position(header, 'Domestic') > 0 AND fields[list_position(header, 'Domestic')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Domestic')] END AS r_domestic,
    CASE WHEN list_position(header, 'Beat') > 0 AND fields[list_position(header, 'Beat')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Beat')] END AS r_beat,
    CASE WHEN list_position(header, 'District') > 0 AND fields[list_position(header, 'District')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'District')] END AS r_district,
    CASE WHEN list_position(header, 'Ward') > 0 AND fields[list_position(header, 'Ward')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Ward')] END AS r_ward,
    CASE WHEN list_position(header, 'Community Area') > 0 AND fields[list_position(header, 'Community Area')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Community Area')] END AS r_community_area,
    CASE WHEN list_position(header, 'FBI Code') > 0 AND fields[list_position(header, 'FBI Code')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'FBI Code')] END AS r_fbi_code,
    CASE WHEN list_position(header, 'X Coordinate') > 0 AND fields[list_position(header, 'X Coordinate')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'X Coordinate')] END AS r_x_coordinate,
    CASE WHEN list_position(header, 'Y Coordinate') > 0 AND fields[list_position(header, 'Y Coordinate')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Y Coordinate')] END AS r_y_coordinate,
    CASE WHEN list_position(header, 'Year') > 0 AND fields[list_position(header, 'Year')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Year')] END AS r_year,
    CASE WHEN list_position(header, 'Updated On') > 0 AND fields[list_position(header, 'Updated On')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Updated On')] END AS r_updated_on,
    CASE WHEN list_position(header, 'Latitude') > 0 AND fields[list_position(header, 'Latitude')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Latitude')] END AS r_latitude,
    CASE WHEN list_position(header, 'Longitude') > 0 AND fields[list_position(header, 'Longitude')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Longitude')] END AS r_longitude,
    CASE WHEN list_position(header, 'Location') > 0 AND fields[list_position(header, 'Location')] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'null') THEN fields[list_position(header, 'Location')] END AS r_location
  FROM f
), t AS (
  SELECT file_name, line_number, line, header, text, fields,
    TRY_CAST(r_id AS BIGINT) AS id,
    r_case_number AS case_number,
    CASE WHEN regexp_full_match(r_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') AND CAST(substr(r_date, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(r_date, '%m/%d/%Y %I:%M:%S %p') END AS date,
    r_block AS block,
    r_iucr AS iucr,
    r_primary_type AS primary_type,
    r_description AS description,
    r_location_description AS location_description,
    CASE WHEN lower(r_arrest) = 'true' THEN true WHEN lower(r_arrest) = 'false' THEN false END AS arrest,
    CASE WHEN lower(r_domestic) = 'true' THEN true WHEN lower(r_domestic) = 'false' THEN false END AS domestic,
    TRY_CAST(r_beat AS BIGINT) AS beat,
    TRY_CAST(r_district AS SMALLINT) AS district,
    TRY_CAST(r_ward AS SMALLINT) AS ward,
    TRY_CAST(r_community_area AS SMALLINT) AS community_area,
    r_fbi_code AS fbi_code,
    TRY_CAST(r_x_coordinate AS BIGINT) AS x_coordinate,
    TRY_CAST(r_y_coordinate AS BIGINT) AS y_coordinate,
    TRY_CAST(r_year AS INTEGER) AS year,
    CASE WHEN regexp_full_match(r_updated_on, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') AND CAST(substr(r_updated_on, 12, 2) AS INTEGER) BETWEEN 1 AND 12 THEN try_strptime(r_updated_on, '%m/%d/%Y %I:%M:%S %p') END AS updated_on,
    TRY_CAST(r_latitude AS DOUBLE) AS latitude,
    TRY_CAST(r_longitude AS DOUBLE) AS longitude,
    r_location AS location,
    (r_id IS NOT NULL AND id IS NULL) OR (r_date IS NOT NULL AND date IS NULL) OR (r_arrest IS NOT NULL AND arrest IS NULL) OR (r_domestic IS NOT NULL AND domestic IS NULL) OR (r_beat IS NOT NULL AND beat IS NULL) OR (r_district IS NOT NULL AND district IS NULL) OR (r_ward IS NOT NULL AND ward IS NULL) OR (r_community_area IS NOT NULL AND community_area IS NULL) OR (r_x_coordinate IS NOT NULL AND x_coordinate IS NULL) OR (r_y_coordinate IS NOT NULL AND y_coordinate IS NULL) OR (r_year IS NOT NULL AND year IS NULL) OR (r_updated_on IS NOT NULL AND updated_on IS NULL) OR (r_latitude IS NOT NULL AND latitude IS NULL) OR (r_longitude IS NOT NULL AND longitude IS NULL) AS bad
  FROM r
), p AS (
  SELECT *, CASE
    WHEN header IS NULL OR NOT list_has_all(header, ['ID', 'Case Number', 'Date', 'Block', 'IUCR', 'Primary Type', 'Description', 'Location Description', 'Arrest', 'Domestic', 'District', 'FBI Code', 'X Coordinate', 'Y Coordinate', 'Year', 'Latitude', 'Longitude']) THEN 'missing_column'
    WHEN text = '' THEN 'blank'
    WHEN len(fields) <> len(header) THEN 'field_count'
    WHEN id IS NULL OR date IS NULL OR bad THEN 'bad_value' END AS reason
  FROM t
)
SELECT file_name, line_number, id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location FROM p WHERE reason IS NULL
