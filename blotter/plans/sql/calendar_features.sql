-- Calendar features of each current incident's event time.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), t AS (SELECT id, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS event_time FROM cur)
SELECT id, event_time, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       dayname(event_time) AS day, CAST(hour(event_time) AS INTEGER) AS hour, isodow(event_time) >= 6 AS is_weekend
FROM t
