-- Monthly sums of the cleaning counters logged by completed transformations.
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
)
SELECT CAST(date_trunc('month', time) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS runs,
  CAST(coalesce(sum(TRY_CAST(details['nulls_dropped'] AS BIGINT)), 0) AS BIGINT) AS nulls_dropped,
  CAST(coalesce(sum(TRY_CAST(details['duplicates_dropped'] AS BIGINT)), 0) AS BIGINT) AS duplicates_dropped,
  CAST(coalesce(sum(TRY_CAST(details['out_of_bounds_dropped'] AS BIGINT)), 0) AS BIGINT) AS out_of_bounds_dropped
FROM r WHERE message = 'Transformation complete' GROUP BY 1
