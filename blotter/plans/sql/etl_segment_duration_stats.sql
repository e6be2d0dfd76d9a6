-- Count and duration statistics of stage-end records per segment, stage and outcome.
WITH l1 AS (SELECT file_name, line, min(line_number) AS line_number FROM etl_log_lines GROUP BY file_name, line),
j AS (
  SELECT file_name, line_number, line, json(line) AS v FROM (SELECT *, json_valid(line) AS ok FROM l1) WHERE ok AND json_type(json(line)) = 'OBJECT'
), r AS (
  SELECT file_name, line_number,
    try_strptime(v->>'time', '%Y-%m-%d %H:%M:%S') AS time, v->>'segment' AS segment, v->>'level' AS level, v->>'message' AS message,
    TRY_CAST(v->>'duration_seconds' AS DOUBLE) AS duration_seconds,
    CASE WHEN json_type(v->'details') = 'OBJECT' THEN CAST(v->'details' AS MAP(VARCHAR, VARCHAR)) END AS details,
    v->>'error' AS error
  FROM j
), s AS (
  SELECT segment, regexp_extract(message, '^(.*) (complete|failed)$', 1) AS stage, regexp_extract(message, '^(.*) (complete|failed)$', 2) AS outcome, duration_seconds
  FROM r WHERE regexp_matches(message, '^(.*) (complete|failed)$')
)
SELECT segment, stage, outcome, CAST(count(*) AS BIGINT) AS records, CAST(count(duration_seconds) AS BIGINT) AS timed,
       avg(duration_seconds) AS mean_seconds, max(duration_seconds) AS max_seconds
FROM s GROUP BY ALL
