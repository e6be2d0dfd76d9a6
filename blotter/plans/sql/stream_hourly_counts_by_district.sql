-- On-time incidents per event hour and district, each counted through its earliest-received row.
WITH f AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) = 1
), h AS (
  SELECT date_trunc('hour', strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS window_start, district, received_at FROM f
)
SELECT window_start, district, CAST(count(*) AS BIGINT) AS incidents FROM h
WHERE district IS NOT NULL AND received_at <= window_start + INTERVAL 49 HOUR
GROUP BY window_start, district
