-- Districts ranked by incidents within each event year, with their share of the year.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT CAST(year(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, district, count(*) AS n FROM cur WHERE district IS NOT NULL GROUP BY 1, 2
)
SELECT year, district, CAST(n AS BIGINT) AS incidents, CAST(dense_rank() OVER (PARTITION BY year ORDER BY n DESC) AS INTEGER) AS rank,
       n / sum(n) OVER (PARTITION BY year) AS share
FROM c
