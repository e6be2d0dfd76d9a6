-- Index, non-index and unknown-code incident counts per event year.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT CAST(year(strptime(cur.date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
       CAST(count_if(k.index_code = 'I') AS BIGINT) AS index_incidents,
       CAST(count_if(k.index_code = 'N') AS BIGINT) AS non_index_incidents,
       CAST(count_if(k.index_code IS NULL) AS BIGINT) AS unknown_code_incidents
FROM cur LEFT JOIN iucr_codes k ON cur.iucr = k.iucr
GROUP BY 1
