-- Per landed extract file: header size, missing, extra and reordered names, data lines, CR endings.
WITH exp AS (SELECT ['ID','Case Number','Date','Block','IUCR','Primary Type','Description','Location Description','Arrest','Domestic','Beat','District','Ward','Community Area','FBI Code','X Coordinate','Y Coordinate','Year','Updated On','Latitude','Longitude','Location'] AS e),
h AS (
  SELECT file_name, ends_with(line, chr(13)) AS crlf,
    list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:"[^"]*(?:""[^"]*)*")?[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) AS header
  FROM extract_lines WHERE line_number = 1
), c AS (SELECT file_name, count_if(line_number > 1) AS n FROM extract_lines GROUP BY file_name)
SELECT h.file_name, CAST(len(header) AS INTEGER) AS header_columns,
  list_filter(e, lambda x: NOT list_contains(header, x)) AS missing,
  list_filter(header, lambda x: NOT list_contains(e, x)) AS extra,
  list_filter(header, lambda x: list_contains(e, x)) <> list_filter(e, lambda x: list_contains(header, x)) AS reordered,
  CAST(c.n AS BIGINT) AS data_lines, crlf
FROM h JOIN c ON h.file_name = c.file_name, exp
