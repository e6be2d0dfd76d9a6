-- Incident groups whose normalised type differs from their code's category.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT cur.iucr, upper(regexp_replace(cur.primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, k.primary_description, CAST(count(*) AS BIGINT) AS incidents
FROM cur JOIN iucr_codes k ON cur.iucr = k.iucr
WHERE cur.primary_type IS NULL OR upper(regexp_replace(cur.primary_type, '^\s+|\s+$', '', 'g')) <> k.primary_description
GROUP BY 1, 2, 3
