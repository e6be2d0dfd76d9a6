-- Per delivery day: revisions of incidents and how many changed the arrest flag or the primary type.
WITH v AS (
  SELECT id, updated_on, min(received_at) AS rx, any_value(arrest) AS arrest, any_value(primary_type) AS primary_type,
         strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS ts
  FROM crime_incidents GROUP BY id, updated_on
), w AS (
  SELECT *, lag(arrest) OVER (PARTITION BY id ORDER BY ts) AS pa, lag(primary_type) OVER (PARTITION BY id ORDER BY ts) AS pt,
         row_number() OVER (PARTITION BY id ORDER BY ts) AS n
  FROM v
)
SELECT CAST(rx AS DATE) AS received_date, CAST(count(*) AS BIGINT) AS revisions,
       CAST(count_if(arrest IS DISTINCT FROM pa) AS BIGINT) AS arrest_changes,
       CAST(count_if(primary_type IS DISTINCT FROM pt) AS BIGINT) AS type_changes
FROM w WHERE n > 1 GROUP BY 1
