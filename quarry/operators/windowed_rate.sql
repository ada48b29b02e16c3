WITH a AS (
  SELECT lower(trim(adapter_type)) AS adapter, (epoch_us(created_at) // 300000000) * 300000000 AS w FROM attempts
), grid AS (
  SELECT d.adapter, g.w FROM (SELECT DISTINCT adapter FROM a) d,
       (SELECT unnest(range((SELECT min(w) FROM a), (SELECT max(w) FROM a) + 1, 300000000)) AS w) g
), c AS (SELECT adapter, w, count(*) AS n FROM a GROUP BY 1, 2)
SELECT make_timestamp(grid.w) AS window_start, grid.adapter, coalesce(c.n, 0) AS attempts,
       coalesce(c.n, 0) / 300.0 AS per_second
FROM grid LEFT JOIN c USING (adapter, w)
