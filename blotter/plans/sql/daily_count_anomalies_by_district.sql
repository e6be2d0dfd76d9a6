-- District-days at least three population standard deviations above the trailing 28-day mean.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), e AS (SELECT district, CAST(strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day FROM cur),
s AS (SELECT min(day) AS lo, max(day) AS hi FROM e),
d AS (SELECT DISTINCT district FROM e WHERE district IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
c AS (SELECT district, day, count(*) AS n FROM e WHERE district IS NOT NULL GROUP BY 1, 2),
dn AS (SELECT d.district, days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents FROM d, days LEFT JOIN c ON c.district = d.district AND c.day = days.day),
w AS (
  SELECT district, day, incidents, row_number() OVER (PARTITION BY district ORDER BY day) AS pos,
         avg(incidents) OVER (PARTITION BY district ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         stddev_pop(incidents) OVER (PARTITION BY district ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_std
  FROM dn
)
SELECT district, day, incidents, trailing_mean, trailing_std, (incidents - trailing_mean) / trailing_std AS z_score
FROM w WHERE pos > 28 AND trailing_std > 0 AND (incidents - trailing_mean) / trailing_std >= 3
