-- Ten blocks with the most current incidents per event year.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), c AS (
  SELECT CAST(year(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS block, count(*) AS n FROM cur GROUP BY 1, 2
), r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, block COLLATE "C") AS INTEGER) AS rank, block, n FROM c)
SELECT year, rank, block, CAST(n AS BIGINT) AS incidents FROM r WHERE rank <= 10
