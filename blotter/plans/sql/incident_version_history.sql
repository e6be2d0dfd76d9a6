-- Every incident version with the span in which it was the newest one known.
WITH v AS (
  SELECT DISTINCT ON (id, updated_on) *, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crime_incidents
), s AS (
  SELECT a.id, a.updated_on, min(b.received_at) AS valid_to FROM v a LEFT JOIN v b ON a.id = b.id AND b.ts > a.ts GROUP BY a.id, a.updated_on
)
SELECT v.* EXCLUDE (ts), s.valid_to, s.valid_to IS NULL AS is_current
FROM v JOIN s USING (id, updated_on) WHERE s.valid_to IS NULL OR s.valid_to > v.received_at
