-- Loose case keys shared by two or more distinct ids.
WITH p AS (SELECT DISTINCT upper(regexp_replace(case_number, '^\s+|\s+$', '', 'g')) AS case_key, id FROM crime_incidents)
SELECT case_key, CAST(count(*) AS BIGINT) AS ids, list_sort(list(id)) AS id_list
FROM p GROUP BY case_key HAVING count(*) >= 2
