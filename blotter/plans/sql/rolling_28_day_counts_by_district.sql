-- Daily counts per district over its active range with a trailing 28-day total.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), e AS (SELECT district, CAST(strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day FROM cur WHERE district IS NOT NULL),
c AS (SELECT district, day, count(*) AS n FROM e GROUP BY 1, 2),
b AS (SELECT district, min(day) AS lo, max(day) AS hi FROM c GROUP BY 1),
g AS (SELECT district, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
dn AS (SELECT g.district, g.day, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents FROM g LEFT JOIN c ON c.district = g.district AND c.day = g.day)
SELECT district, day, incidents,
       CAST(sum(incidents) OVER (PARTITION BY district ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28
FROM dn
