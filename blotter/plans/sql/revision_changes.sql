-- First versus latest version of incidents delivered in two or more versions.
WITH v AS (SELECT DISTINCT id, updated_on, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS ts, arrest, primary_type, received_at FROM crime_incidents),
g AS (SELECT id, count(*) AS versions,
        arg_min(struct_pack(v := arrest), ts).v AS first_arrest, arg_max(struct_pack(v := arrest), ts).v AS last_arrest,
        arg_min(struct_pack(v := primary_type), ts).v AS ft, arg_max(struct_pack(v := primary_type), ts).v AS lt,
        arg_min(received_at, ts) AS first_received_at, arg_max(received_at, ts) AS last_received_at
      FROM v GROUP BY id)
SELECT id, CAST(versions AS BIGINT) AS versions, first_arrest, last_arrest, first_arrest IS DISTINCT FROM last_arrest AS arrest_changed,
       ft IS DISTINCT FROM lt AS type_changed, first_received_at, last_received_at
FROM g WHERE versions >= 2
