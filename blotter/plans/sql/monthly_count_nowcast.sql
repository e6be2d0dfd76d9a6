-- Reported and expected incidents per month of the event.
WITH firsts AS (
  SELECT id, arg_min(struct_pack(date := date, rx := received_at), struct_pack(a := received_at, b := strptime(updated_on, '%m/%d/%Y %I:%M:%S %p'))) AS f
  FROM crime_incidents GROUP BY id
), months AS (
  SELECT CAST(date_trunc('month', strptime(f.date, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS m, CAST(date_trunc('month', f.rx) AS DATE) AS r FROM firsts
), n AS (SELECT m, year(m) * 12 + month(m) AS mi, greatest(year(r) * 12 + month(r) - year(m) * 12 - month(m), 0) AS delay FROM months
), latest AS (SELECT year(max(received_at)) * 12 + month(max(received_at)) AS t FROM crime_incidents
), c AS (
  SELECT e.mi, d.d, (SELECT count(*) FROM n WHERE n.mi = e.mi AND n.delay <= d.d) AS known
  FROM (SELECT DISTINCT mi FROM n) e, (SELECT unnest(range(0, (SELECT any_value(t) - min(mi) + 2 FROM n, latest))) AS d) d
), g AS (
  SELECT a.d, CASE WHEN sum(a.known) > 0 THEN sum(b.known) / sum(a.known) ELSE 1 END AS g
  FROM c a JOIN c b ON b.mi = a.mi AND b.d = a.d + 1 WHERE a.mi + a.d + 1 <= (SELECT t FROM latest) GROUP BY a.d
), reported AS (SELECT m, mi, count(*) AS reported FROM n GROUP BY ALL)
SELECT m AS event_month, reported, reported * coalesce((SELECT product(g) FROM g WHERE d >= greatest(latest.t - mi, 0)), 1.0) AS expected
FROM reported, latest
