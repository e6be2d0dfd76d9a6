-- Offence codes of current incidents absent from the code table, with a zero-padding hint.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), u AS (SELECT iucr, count(*) AS n FROM cur WHERE iucr NOT IN (SELECT iucr FROM iucr_codes) GROUP BY iucr)
SELECT iucr, CAST(n AS BIGINT) AS incidents,
       (CASE WHEN length(iucr) < 4 THEN lpad(iucr, 4, '0') ELSE iucr END) IN (SELECT iucr FROM iucr_codes) AS zero_pad_match
FROM u
