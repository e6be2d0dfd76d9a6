-- Valid run-log records parsed with a fixed schema.
WITH j AS (
  SELECT file_name, line_number, line, json(line) AS v FROM (SELECT *, json_valid(line) AS ok FROM etl_log_lines) WHERE ok AND json_type(json(line)) = 'OBJECT'
), r AS (
  SELECT file_name, line_number,
    try_strptime(v->>'time', '%Y-%m-%d %H:%M:%S') AS time, v->>'segment' AS segment, v->>'level' AS level, v->>'message' AS message,
    TRY_CAST(v->>'duration_seconds' AS DOUBLE) AS duration_seconds,
    CASE WHEN json_type(v->'details') = 'OBJECT' THEN CAST(v->'details' AS MAP(VARCHAR, VARCHAR)) END AS details,
    v->>'error' AS error
  FROM j
)
SELECT * FROM r
