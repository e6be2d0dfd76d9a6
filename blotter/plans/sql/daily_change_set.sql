-- Per delivery day, the ids that received a new or updated version.
WITH v AS (SELECT id, updated_on, CAST(min(received_at) AS DATE) AS d FROM crime_incidents GROUP BY id, updated_on),
g AS (SELECT d AS received_date, id, count(*) AS versions, arg_max(updated_on, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS latest_updated_on FROM v GROUP BY d, id)
SELECT received_date, id, CASE WHEN received_date = min(received_date) OVER (PARTITION BY id) THEN 'new' ELSE 'updated' END AS change,
       CAST(versions AS BIGINT) AS versions, latest_updated_on
FROM g
