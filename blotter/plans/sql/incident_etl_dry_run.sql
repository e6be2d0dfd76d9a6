-- The dry run's validation report of the raw feed.
WITH loaded AS (
  SELECT id, case_number, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS date, block, iucr, primary_type,
         description, location_description, arrest, domestic, district, fbi_code, x_coordinate,
         y_coordinate, year, latitude, longitude
  FROM crime_incidents
), feat AS (
  SELECT *, CAST(month(date) AS INTEGER) AS month, dayname(date) AS day, CAST(hour(date) AS INTEGER) AS hour
  FROM loaded
), a AS (SELECT count(*) AS rows,
  count_if(date < TIMESTAMP '2001-01-01') AS min_date, count_if(date > CAST(current_date AS TIMESTAMP)) AS max_date,
  count_if(latitude < 41.6 AND NOT isnan(latitude)) + count_if(latitude > 42.1 AND NOT isnan(latitude)) + count_if(abs(longitude) < 87.5 AND NOT isnan(longitude)) + count_if(abs(longitude) > 87.9 AND NOT isnan(longitude)) AS box,
  36 - count(DISTINCT primary_type) FILTER (WHERE primary_type IN ('BATTERY','THEFT','NARCOTICS','ASSAULT','BURGLARY','ROBBERY','DECEPTIVE PRACTICE','OTHER OFFENSE','CRIMINAL DAMAGE','WEAPONS VIOLATION','CRIMINAL TRESPASS','MOTOR VEHICLE THEFT','SEX OFFENSE','INTERFERENCE WITH PUBLIC OFFICER','OFFENSE INVOLVING CHILDREN','PUBLIC PEACE VIOLATION','PROSTITUTION','GAMBLING','CRIM SEXUAL ASSAULT','LIQUOR LAW VIOLATION','CRIMINAL SEXUAL ASSAULT','ARSON','STALKING','KIDNAPPING','INTIMIDATION','CONCEALED CARRY LICENSE VIOLATION','NON - CRIMINAL','HUMAN TRAFFICKING','OBSCENITY','PUBLIC INDECENCY','OTHER NARCOTIC VIOLATION','NON-CRIMINAL','HOMICIDE','NON-CRIMINAL (SUBJECT SPECIFIED)','RITUALISM','DOMESTIC VIOLENCE')) AS cov,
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
  count_if(district IS NULL) AS n_district,
  count_if(fbi_code IS NULL) AS n_fbi_code,
  count_if(x_coordinate IS NULL) AS n_x_coordinate,
  count_if(y_coordinate IS NULL) AS n_y_coordinate,
  count_if(year IS NULL) AS n_year,
  count_if(latitude IS NULL OR isnan(latitude)) AS n_latitude,
  count_if(longitude IS NULL OR isnan(longitude)) AS n_longitude,
  count_if(month IS NULL) AS n_month,
  count_if(day IS NULL) AS n_day,
  count_if(hour IS NULL) AS n_hour,
  0 AS z FROM feat)
SELECT 'required_columns' AS "check", CAST(NULL AS VARCHAR) AS "column", CAST(0 AS BIGINT) AS failures, true AS passed
UNION ALL SELECT 'min_date', NULL, CAST(min_date AS BIGINT), rows > 0 AND min_date = 0 FROM a
UNION ALL SELECT 'max_date', NULL, CAST(max_date AS BIGINT), rows > 0 AND max_date = 0 FROM a
UNION ALL SELECT 'box_violations', NULL, CAST(box AS BIGINT), rows > 0 AND box * 100.0 / rows < 1 FROM a
UNION ALL SELECT 'type_coverage', NULL, CAST(cov AS BIGINT), rows > 0 AND cov = 0 FROM a
UNION ALL SELECT 'null_rate', 'id', CAST(n_id AS BIGINT), rows > 0 AND n_id / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'case_number', CAST(n_case_number AS BIGINT), rows > 0 AND n_case_number / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'date', CAST(n_date AS BIGINT), rows > 0 AND n_date / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'block', CAST(n_block AS BIGINT), rows > 0 AND n_block / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'iucr', CAST(n_iucr AS BIGINT), rows > 0 AND n_iucr / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'primary_type', CAST(n_primary_type AS BIGINT), rows > 0 AND n_primary_type / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'description', CAST(n_description AS BIGINT), rows > 0 AND n_description / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'location_description', CAST(n_location_description AS BIGINT), rows > 0 AND n_location_description / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'arrest', CAST(n_arrest AS BIGINT), rows > 0 AND n_arrest / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'domestic', CAST(n_domestic AS BIGINT), rows > 0 AND n_domestic / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'district', CAST(n_district AS BIGINT), rows > 0 AND n_district / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'fbi_code', CAST(n_fbi_code AS BIGINT), rows > 0 AND n_fbi_code / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'x_coordinate', CAST(n_x_coordinate AS BIGINT), rows > 0 AND n_x_coordinate / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'y_coordinate', CAST(n_y_coordinate AS BIGINT), rows > 0 AND n_y_coordinate / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'year', CAST(n_year AS BIGINT), rows > 0 AND n_year / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'latitude', CAST(n_latitude AS BIGINT), rows > 0 AND n_latitude / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'longitude', CAST(n_longitude AS BIGINT), rows > 0 AND n_longitude / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'month', CAST(n_month AS BIGINT), rows > 0 AND n_month / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'day', CAST(n_day AS BIGINT), rows > 0 AND n_day / rows < 0.05 FROM a
UNION ALL SELECT 'null_rate', 'hour', CAST(n_hour AS BIGINT), rows > 0 AND n_hour / rows < 0.05 FROM a
