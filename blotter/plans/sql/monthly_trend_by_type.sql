-- Monthly counts per normalised type with the previous calendar month's count and change.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, CAST(date_trunc('month', strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS month_start, count(*) AS n
  FROM cur WHERE primary_type IS NOT NULL GROUP BY 1, 2
)
SELECT a.primary_type, a.month_start, CAST(a.n AS BIGINT) AS incidents, CAST(coalesce(p.n, 0) AS BIGINT) AS prev_incidents,
       CASE WHEN coalesce(p.n, 0) <> 0 THEN (a.n - p.n) * 100.0 / p.n END AS change_pct
FROM c a LEFT JOIN c p ON a.primary_type = p.primary_type AND p.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
