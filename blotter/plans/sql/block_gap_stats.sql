-- Minimum, mean and maximum hours between consecutive incidents per normalised block.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), e AS (SELECT upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS block, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS t FROM cur),
g AS (SELECT block, epoch_us(t - lag(t) OVER (PARTITION BY block ORDER BY t)) / 3600000000.0 AS gap FROM e)
SELECT block, CAST(count(gap) AS BIGINT) AS gaps, min(gap) AS min_gap_hours, avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours
FROM g GROUP BY block HAVING count(gap) >= 1
