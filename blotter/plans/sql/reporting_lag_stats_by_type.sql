-- Reporting lag per normalised type: mean, nearest-rank median and 95th percentile, maximum.
WITH g AS (
  SELECT id, arg_max(date, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS d, arg_max(struct_pack(v := primary_type), strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')).v AS t, min(received_at) AS rx
  FROM crime_incidents GROUP BY id
), l AS (
  SELECT upper(regexp_replace(t, '^\s+|\s+$', '', 'g')) AS primary_type,
         epoch_us(rx - strptime(d, '%m/%d/%Y %I:%M:%S %p')) / 3600000000.0 AS lag
  FROM g
), r AS (
  SELECT primary_type, lag, row_number() OVER (PARTITION BY primary_type ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY primary_type) AS n
  FROM l WHERE primary_type IS NOT NULL
)
SELECT primary_type, CAST(max(n) AS BIGINT) AS incidents, avg(lag) AS mean_lag_hours,
       max(lag) FILTER (WHERE rn = (n * 50 + 99) // 100) AS median_lag_hours,
       max(lag) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95_lag_hours,
       max(lag) AS max_lag_hours
FROM r GROUP BY primary_type
