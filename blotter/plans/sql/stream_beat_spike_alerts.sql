-- Beats and event hours with at least five incidents, each counted through its earliest-received row.
WITH f AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) = 1
)
SELECT beat, date_trunc('hour', strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS window_start, CAST(count(*) AS BIGINT) AS incidents
FROM f GROUP BY 1, 2 HAVING count(*) >= 5
