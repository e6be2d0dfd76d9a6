-- Violent, property and other counts and violent share per district and event year over current incidents.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), s AS (
  SELECT district, CAST(year(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
         CASE WHEN upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) IN ('HOMICIDE','ASSAULT','BATTERY','ROBBERY','ARSON','CRIMINAL SEXUAL ASSAULT') THEN 'violent'
              WHEN upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) IN ('THEFT','BURGLARY','MOTOR VEHICLE THEFT','CRIMINAL DAMAGE','CRIMINAL TRESPASS') THEN 'property'
              ELSE 'other' END AS sev
  FROM cur WHERE district IS NOT NULL
)
SELECT district, year, CAST(count_if(sev = 'violent') AS BIGINT) AS violent,
       CAST(count_if(sev = 'property') AS BIGINT) AS property, CAST(count_if(sev = 'other') AS BIGINT) AS other,
       count_if(sev = 'violent') / count(*) AS violent_share
FROM s GROUP BY district, year
