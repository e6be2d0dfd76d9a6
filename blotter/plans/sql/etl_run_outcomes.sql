-- One row per logged run: start, stage outcomes, export and summary results, first error.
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
SELECT file_name, min(time) AS started_at,
  arg_min(regexp_extract(message, ' (complete|failed)$', 1), line_number) FILTER (WHERE message IN ('Validation complete', 'Validation failed')) AS validation,
  arg_min(regexp_extract(message, ' (complete|failed)$', 1), line_number) FILTER (WHERE message IN ('Transformation complete', 'Transformation failed')) AS transformation,
  arg_min(struct_pack(v := details['result']), line_number) FILTER (WHERE message = 'Export complete').v AS export_result,
  arg_min(struct_pack(v := details['result']), line_number) FILTER (WHERE message = 'Summary tables export complete').v AS summaries_result,
  arg_min(struct_pack(v := details['error']), line_number) FILTER (WHERE level = 'ERROR').v AS error
FROM r GROUP BY file_name
