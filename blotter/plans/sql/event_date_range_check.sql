-- Earliest and latest event time and rows outside 2001-01-01 .. start of today.
WITH t AS (SELECT strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crime_incidents)
SELECT min(ts) AS min_date, max(ts) AS max_date,
       CAST(count_if(ts < TIMESTAMP '2001-01-01 00:00:00') AS BIGINT) AS before_min,
       CAST(count_if(ts > CAST(current_date AS TIMESTAMP)) AS BIGINT) AS after_max,
       count_if(ts < TIMESTAMP '2001-01-01 00:00:00') = 0 AND count_if(ts > CAST(current_date AS TIMESTAMP)) = 0 AND count(*) > 0 AS passed
FROM t
