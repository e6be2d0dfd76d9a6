-- Weekend and weekday counts, weekend share and arrest percentages per normalised primary type.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
), s AS (
  SELECT upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, arrest,
         isodow(strptime(date, '%m/%d/%Y %I:%M:%S %p')) >= 6 AS wk
  FROM cur WHERE primary_type IS NOT NULL
), g AS (
  SELECT primary_type, CAST(count_if(wk) AS BIGINT) AS we, CAST(count_if(NOT wk) AS BIGINT) AS wd,
         CAST(count_if(wk AND arrest) AS BIGINT) AS wea, CAST(count_if(NOT wk AND arrest) AS BIGINT) AS wda
  FROM s GROUP BY primary_type
)
SELECT primary_type, we AS weekend_incidents, wd AS weekday_incidents, we / (we + wd) AS weekend_share,
       CASE WHEN we > 0 THEN CAST(CAST((20000 * (wea) + (we)) // (2 * (we)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS weekend_arrest_pct,
       CASE WHEN wd > 0 THEN CAST(CAST((20000 * (wda) + (wd)) // (2 * (wd)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS weekday_arrest_pct
FROM g
