-- Per delivery day: rows, new incidents, late new incidents and the largest whole-day lag.
WITH r AS (
  SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows,
         max(floor(epoch_us(received_at - strptime(date, '%m/%d/%Y %I:%M:%S %p')) / 86400000000.0)) AS max_lag_days
  FROM crime_incidents GROUP BY 1
), f AS (
  SELECT id, min(received_at) AS rx, arg_min(date, received_at) AS d FROM crime_incidents GROUP BY id
), n AS (
  SELECT CAST(rx AS DATE) AS received_date, count(*) AS new_incidents,
         count_if(epoch_us(rx - strptime(d, '%m/%d/%Y %I:%M:%S %p')) / 3600000000.0 > 720) AS late_incidents
  FROM f GROUP BY 1
)
SELECT r.received_date, CAST(r.rows AS BIGINT) AS rows, CAST(coalesce(n.new_incidents, 0) AS BIGINT) AS new_incidents,
       CAST(coalesce(n.late_incidents, 0) AS BIGINT) AS late_incidents, CAST(r.max_lag_days AS BIGINT) AS max_lag_days
FROM r LEFT JOIN n ON r.received_date = n.received_date
