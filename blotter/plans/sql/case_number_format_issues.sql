-- Current incidents with a malformed case number and the kind of fault.
WITH cur AS (
  SELECT * FROM crime_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT id, case_number,
  CASE WHEN regexp_full_match(regexp_replace(case_number, '^\s+|\s+$', '', 'g'), '[A-Z]{2}[0-9]{6,}') THEN 'whitespace'
       WHEN regexp_full_match(upper(regexp_replace(case_number, '^\s+|\s+$', '', 'g')), '[A-Z]{2}[0-9]{6,}') THEN 'lower_case'
       ELSE 'other' END AS issue
FROM cur WHERE NOT coalesce(regexp_full_match(case_number, '[A-Z]{2}[0-9]{6,}'), false)
