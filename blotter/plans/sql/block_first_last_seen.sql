-- First and last event, incidents and distinct normalised types per normalised block.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS block, min(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS first_event, max(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS last_event, CAST(count(*) AS BIGINT) AS incidents,
       CAST(count(DISTINCT upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g'))) AS BIGINT) AS distinct_types
FROM cur GROUP BY 1
