-- Current incidents breaking at least one data rule, with the sorted rule names.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), j AS (
  SELECT cur.*, k.iucr AS code, b.beat AS bb, b.district AS bd,
    latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AS loc
  FROM cur LEFT JOIN iucr_codes k ON cur.iucr = k.iucr LEFT JOIN police_beats b ON cur.beat = b.beat
), r AS (
  SELECT id, list_sort(list_filter([
    CASE WHEN NOT loc THEN 'missing_coordinates' END,
    CASE WHEN loc AND NOT (latitude BETWEEN 41.6 AND 42.1 AND abs(longitude) BETWEEN 87.5 AND 87.9) THEN 'outside_box' END,
    CASE WHEN NOT coalesce(upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) IN ('BATTERY','THEFT','NARCOTICS','ASSAULT','BURGLARY','ROBBERY','DECEPTIVE PRACTICE','OTHER OFFENSE','CRIMINAL DAMAGE','WEAPONS VIOLATION','CRIMINAL TRESPASS','MOTOR VEHICLE THEFT','SEX OFFENSE','INTERFERENCE WITH PUBLIC OFFICER','OFFENSE INVOLVING CHILDREN','PUBLIC PEACE VIOLATION','PROSTITUTION','GAMBLING','CRIM SEXUAL ASSAULT','LIQUOR LAW VIOLATION','CRIMINAL SEXUAL ASSAULT','ARSON','STALKING','KIDNAPPING','INTIMIDATION','CONCEALED CARRY LICENSE VIOLATION','NON - CRIMINAL','HUMAN TRAFFICKING','OBSCENITY','PUBLIC INDECENCY','OTHER NARCOTIC VIOLATION','NON-CRIMINAL','HOMICIDE','NON-CRIMINAL (SUBJECT SPECIFIED)','RITUALISM','DOMESTIC VIOLENCE'), false) THEN 'unknown_type' END,
    CASE WHEN code IS NULL THEN 'unknown_iucr' END,
    CASE WHEN bb IS NULL OR district IS NULL OR district <> bd THEN 'beat_mismatch' END,
    CASE WHEN x_coordinate = 0 AND y_coordinate = 0 THEN 'zero_projection' END], lambda x: x IS NOT NULL)) AS reasons
  FROM j
)
SELECT id, reasons FROM r WHERE len(reasons) > 0
