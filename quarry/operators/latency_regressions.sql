WITH v AS (
  SELECT operation, floor((epoch_us(end_time) - epoch_us(start_time)) / 1000.0) AS ms,
         (epoch_us(end_time) // 900000000) * 900000000 AS w
  FROM spans WHERE end_time IS NOT NULL
), vi AS (
  SELECT operation, w,
         CASE WHEN ms <= 1 THEN 1 WHEN ms <= 5 THEN 2 WHEN ms <= 10 THEN 3 WHEN ms <= 50 THEN 4
              WHEN ms <= 100 THEN 5 WHEN ms <= 500 THEN 6 WHEN ms <= 1000 THEN 7 WHEN ms <= 5000 THEN 8
              WHEN ms <= 10000 THEN 9 ELSE 10 END AS i
  FROM v
), h AS (
  SELECT operation, w, i, count(*) AS n FROM vi GROUP BY operation, w, i
), wins AS (
  SELECT DISTINCT operation, w FROM h
), hb AS (
  SELECT 'recent' AS kind, operation, w, i, n FROM h
  UNION ALL
  SELECT 'base' AS kind, x.operation, x.w, h.i, sum(h.n) AS n
  FROM wins x JOIN h ON h.operation = x.operation AND h.w BETWEEN x.w - 6300000000 AND x.w - 3600000000
  GROUP BY x.operation, x.w, h.i
), b(i, lo, hi) AS (
  VALUES (1, 0.0, 0.001), (2, 0.001, 0.005), (3, 0.005, 0.01), (4, 0.01, 0.05), (5, 0.05, 0.1),
         (6, 0.1, 0.5), (7, 0.5, 1.0), (8, 1.0, 5.0), (9, 5.0, 10.0), (10, 10.0, 'inf'::DOUBLE)
), grid AS (
  SELECT k.kind, k.operation, k.w, b.i, b.lo::DOUBLE AS lo, b.hi::DOUBLE AS hi, coalesce(hb.n, 0) AS n
  FROM (SELECT DISTINCT kind, operation, w FROM hb) k CROSS JOIN b
  LEFT JOIN hb ON hb.kind = k.kind AND hb.operation = k.operation AND hb.w = k.w AND hb.i = b.i
), cum AS (
  SELECT *, sum(n) OVER (PARTITION BY kind, operation, w ORDER BY i) AS c,
         sum(n) OVER (PARTITION BY kind, operation, w) AS total
  FROM grid
), pick AS (
  SELECT kind, operation, w, min(i) AS i FROM cum WHERE c >= 0.99 * total GROUP BY kind, operation, w
), q AS (
  SELECT c.kind, c.operation, c.w,
         CASE WHEN c.i = 10 THEN 10.0 ELSE c.lo + (c.hi - c.lo) * (0.99 * c.total - (c.c - c.n)) / c.n END AS p99
  FROM cum c JOIN pick p ON p.kind = c.kind AND p.operation = c.operation AND p.w = c.w AND p.i = c.i
)
SELECT r.operation, make_timestamp(r.w) AS window_start, r.p99 AS recent_p99_s, bq.p99 AS baseline_p99_s
FROM q r JOIN q bq ON r.kind = 'recent' AND bq.kind = 'base' AND bq.operation = r.operation AND bq.w = r.w
WHERE r.p99 > 2 * bq.p99
