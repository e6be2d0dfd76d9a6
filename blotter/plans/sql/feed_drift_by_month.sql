-- Distance between each month's category values and those of the 12 months before it.
WITH versions AS (
  SELECT DISTINCT ON (id, updated_on) CAST(date_trunc('month', received_at) AS DATE) AS month, primary_type, description, location_description, fbi_code
  FROM crime_incidents
), vals AS (
  SELECT month, 'primary_type' AS col, primary_type AS v FROM versions
  UNION ALL SELECT month, 'description', description FROM versions
  UNION ALL SELECT month, 'location_description', location_description FROM versions
  UNION ALL SELECT month, 'fbi_code', fbi_code FROM versions
), now_share AS (
  SELECT month, col, v, count(*) / sum(count(*)) OVER (PARTITION BY month, col) AS p FROM vals GROUP BY month, col, v
), months AS (SELECT month, col, count(*) AS versions FROM vals GROUP BY ALL
), before_share AS (
  SELECT m.month, m.col, o.v, count(*) / sum(count(*)) OVER (PARTITION BY m.month, m.col) AS q
  FROM months m JOIN vals o ON o.col = m.col AND o.month < m.month AND o.month >= m.month - INTERVAL 12 MONTH GROUP BY m.month, m.col, o.v
), apart AS (
  SELECT coalesce(n.month, b.month) AS month, coalesce(n.col, b.col) AS col, sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 AS drift, count(q) AS earlier
  FROM now_share n FULL JOIN before_share b ON n.month = b.month AND n.col = b.col AND n.v IS NOT DISTINCT FROM b.v GROUP BY 1, 2
), firsts AS (SELECT col, v, min(month) AS month FROM vals GROUP BY ALL
), fresh AS (SELECT month, col, count(*) AS new_values FROM firsts GROUP BY ALL)
SELECT m.month AS received_month, m.col AS "column", m.versions, coalesce(f.new_values, 0) AS new_values,
  CASE WHEN a.earlier > 0 THEN a.drift END AS drift
FROM months m JOIN apart a USING (month, col) LEFT JOIN fresh f USING (month, col)
