-- Current incidents per weekday-by-hour cell of the week, all 168 cells.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT dayname(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS day, CAST(hour(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS hour, count(*) AS n
  FROM cur GROUP BY ALL
), grid AS (
  SELECT d.day, CAST(h.hour AS INTEGER) AS hour
  FROM (VALUES ('Monday'),('Tuesday'),('Wednesday'),('Thursday'),('Friday'),('Saturday'),('Sunday')) d(day),
       range(24) h(hour)
)
SELECT grid.day, grid.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents
FROM grid LEFT JOIN c ON grid.day = c.day AND grid.hour = c.hour
