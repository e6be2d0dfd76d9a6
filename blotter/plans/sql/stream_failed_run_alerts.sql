-- ERROR records of the run logs, a repeated line counting once at its first line number.
WITH l1 AS (SELECT file_name, line, min(line_number) AS line_number FROM etl_log_lines GROUP BY file_name, line),
j AS (SELECT file_name, line_number, json(line) AS v FROM l1 WHERE json_valid(line) AND json_type(json(line)) = 'OBJECT')
SELECT file_name, line_number, try_strptime(v->>'time', '%Y-%m-%d %H:%M:%S') AS time, v->>'segment' AS segment,
       v->>'message' AS message, v->>'error' AS error
FROM j WHERE v->>'level' = 'ERROR'
