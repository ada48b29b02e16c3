WITH v AS (
  SELECT lower(trim(adapter_type)) AS adapter, greatest(duration_ms, 0) / 1000.0 AS x
  FROM attempts WHERE duration_ms IS NOT NULL
), b(i, bound) AS (
  VALUES (1, 0.05), (2, 0.1), (3, 0.25), (4, 0.5), (5, 1.0), (6, 2.0), (7, 5.0), (8, 10.0), (9, 30.0),
         (10, 60.0), (11, 120.0), (12, 'inf'::DOUBLE)
), n AS (SELECT adapter, count(*) AS cnt FROM v GROUP BY 1),
h AS (
  SELECT n.adapter, b.i, b.bound, n.cnt,
         (SELECT count(*) FROM v WHERE v.adapter = n.adapter AND v.x <= b.bound) AS cum
  FROM n CROSS JOIN b
), hl AS (
  SELECT *, coalesce(lag(cum) OVER (PARTITION BY adapter ORDER BY i), 0) AS c0,
         coalesce(lag(bound) OVER (PARTITION BY adapter ORDER BY i), 0) AS b0
  FROM h
), q(q) AS (VALUES (0.5), (0.95), (0.99)),
pick AS (
  SELECT hl.adapter, q.q, min(hl.i) AS i FROM hl CROSS JOIN q WHERE hl.cum >= q.q * hl.cnt GROUP BY 1, 2
)
SELECT p.adapter, p.q::DOUBLE AS q,
       CASE WHEN hl.i = 12 THEN 120.0
            ELSE hl.b0 + (hl.bound - hl.b0) * (p.q * hl.cnt - hl.c0) / (hl.cum - hl.c0) END AS value
FROM pick p JOIN hl ON hl.adapter = p.adapter AND hl.i = p.i
