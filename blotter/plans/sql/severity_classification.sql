-- Severity class of each current incident from its exact stored primary type.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT id, CASE WHEN primary_type IN ('HOMICIDE','ASSAULT','BATTERY','ROBBERY','ARSON','CRIMINAL SEXUAL ASSAULT') THEN 'violent'
                WHEN primary_type IN ('THEFT','BURGLARY','MOTOR VEHICLE THEFT','CRIMINAL DAMAGE','CRIMINAL TRESPASS') THEN 'property'
                ELSE 'other' END AS severity
FROM cur
