-- Arrest rate of each year as known at the end of every month of delivery.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS DATE) AS snapshot_month
  FROM crime_incidents
), rows_at AS (
  SELECT DISTINCT id, updated_on, received_at, year, arrest, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crime_incidents
), known AS (
  SELECT m.snapshot_month, r.id, arg_max(struct_pack(year := r.year, arrest := r.arrest), r.ts) AS v
  FROM months m JOIN rows_at r ON r.received_at < m.snapshot_month + INTERVAL 1 MONTH GROUP BY ALL
), rates AS (
  SELECT snapshot_month, v.year AS year, count(*) AS incidents, count_if(v.arrest) AS arrests,
    CAST(CAST((20000 * count_if(v.arrest) + count(*)) // (2 * count(*)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) AS arrest_percentage
  FROM known GROUP BY ALL
)
SELECT r.snapshot_month, r.year, CAST(r.incidents AS BIGINT) AS incidents, CAST(r.arrests AS BIGINT) AS arrests, r.arrest_percentage,
  CAST(r.arrest_percentage - p.arrest_percentage AS DECIMAL(5,2)) AS change
FROM rates r LEFT JOIN rates p ON p.year = r.year AND p.snapshot_month = r.snapshot_month - INTERVAL 1 MONTH
