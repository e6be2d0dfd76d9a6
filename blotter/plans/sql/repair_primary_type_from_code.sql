-- Offence codes and primary types repaired from the code table.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), j AS (
  SELECT cur.id, cur.iucr, cur.primary_type, e.iucr AS ex, e.primary_description AS exd, p.iucr AS pd, p.primary_description AS pdd
  FROM cur LEFT JOIN iucr_codes e ON cur.iucr = e.iucr
  LEFT JOIN iucr_codes p ON (CASE WHEN length(cur.iucr) < 4 THEN lpad(cur.iucr, 4, '0') ELSE cur.iucr END) = p.iucr
), f AS (
  SELECT id, iucr, primary_type,
    CASE WHEN ex IS NOT NULL THEN iucr WHEN pd IS NOT NULL THEN pd ELSE iucr END AS iucr_fixed,
    CASE WHEN upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) IN ('BATTERY','THEFT','NARCOTICS','ASSAULT','BURGLARY','ROBBERY','DECEPTIVE PRACTICE','OTHER OFFENSE','CRIMINAL DAMAGE','WEAPONS VIOLATION','CRIMINAL TRESPASS','MOTOR VEHICLE THEFT','SEX OFFENSE','INTERFERENCE WITH PUBLIC OFFICER','OFFENSE INVOLVING CHILDREN','PUBLIC PEACE VIOLATION','PROSTITUTION','GAMBLING','CRIM SEXUAL ASSAULT','LIQUOR LAW VIOLATION','CRIMINAL SEXUAL ASSAULT','ARSON','STALKING','KIDNAPPING','INTIMIDATION','CONCEALED CARRY LICENSE VIOLATION','NON - CRIMINAL','HUMAN TRAFFICKING','OBSCENITY','PUBLIC INDECENCY','OTHER NARCOTIC VIOLATION','NON-CRIMINAL','HOMICIDE','NON-CRIMINAL (SUBJECT SPECIFIED)','RITUALISM','DOMESTIC VIOLENCE') THEN upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) WHEN ex IS NOT NULL THEN exd WHEN pd IS NOT NULL THEN pdd END AS type_fixed
  FROM j
)
SELECT id, iucr_fixed, type_fixed, (iucr_fixed IS DISTINCT FROM iucr) OR (type_fixed IS DISTINCT FROM primary_type) AS repaired FROM f
