WITH v AS (
  SELECT operation, floor((epoch_us(end_time) - epoch_us(start_time)) / 1000.0)::BIGINT AS ms
  FROM spans WHERE end_time IS NOT NULL
), b(i, bound) AS (
  VALUES (1, 0.001), (2, 0.005), (3, 0.01), (4, 0.05), (5, 0.1), (6, 0.5), (7, 1.0), (8, 5.0), (9, 10.0),
         (10, 'inf'::DOUBLE)
), n AS (SELECT operation, count(*) AS cnt, sum(ms) AS total FROM v GROUP BY 1),
h AS (
  SELECT n.operation, b.i, b.bound::DOUBLE AS bound, n.cnt,
         (SELECT count(*) FROM v WHERE v.operation = n.operation AND v.ms <= b.bound * 1000) AS cum
  FROM n CROSS JOIN b
), hl AS (
  SELECT *, coalesce(lag(cum) OVER (PARTITION BY operation ORDER BY i), 0) AS c0,
         coalesce(lag(bound) OVER (PARTITION BY operation ORDER BY i), 0) AS b0
  FROM h
), q(q) AS (VALUES (0.5), (0.95), (0.99)),
pick AS (
  SELECT hl.operation, q.q, min(hl.i) AS i FROM hl CROSS JOIN q WHERE hl.cum >= q.q * hl.cnt GROUP BY 1, 2
), val AS (
  SELECT p.operation, p.q,
         CASE WHEN hl.i = 10 THEN 10.0
              ELSE hl.b0 + (hl.bound - hl.b0) * (p.q * hl.cnt - hl.c0) / (hl.cum - hl.c0) END AS value
  FROM pick p JOIN hl ON hl.operation = p.operation AND hl.i = p.i
)
SELECT n.operation, n.cnt AS spans, n.total AS total_ms,
       max(value) FILTER (WHERE q = 0.5) AS p50_s, max(value) FILTER (WHERE q = 0.95) AS p95_s,
       max(value) FILTER (WHERE q = 0.99) AS p99_s
FROM n LEFT JOIN val USING (operation) GROUP BY n.operation, n.cnt, n.total
