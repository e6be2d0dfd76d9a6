-- Days from event to the first delivery recording an arrest, for ids first delivered without one.
WITH g AS (
  SELECT id, arg_min(arrest, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS first_arrest, arg_max(date, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS last_date,
         arg_max(struct_pack(v := primary_type), strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')).v AS last_type, min(received_at) FILTER (WHERE arrest) AS arrest_at
  FROM crime_incidents GROUP BY id
), p AS (
  SELECT upper(regexp_replace(last_type, '^\s+|\s+$', '', 'g')) AS primary_type,
         epoch_us(arrest_at - strptime(last_date, '%m/%d/%Y %I:%M:%S %p')) / 86400000000.0 AS lag_days
  FROM g WHERE NOT first_arrest AND arrest_at IS NOT NULL
)
SELECT primary_type, CAST(count(*) AS BIGINT) AS incidents, avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days
FROM p WHERE primary_type IS NOT NULL GROUP BY primary_type
