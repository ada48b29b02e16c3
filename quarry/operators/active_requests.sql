WITH p AS (
  SELECT lower(trim(adapter_type)) AS adapter, epoch_us(created_at) - greatest(duration_ms, 0) * 1000 AS t, 1 AS d
  FROM attempts WHERE duration_ms IS NOT NULL
  UNION ALL
  SELECT lower(trim(adapter_type)), epoch_us(created_at), -1 FROM attempts WHERE duration_ms IS NOT NULL
), n AS (SELECT adapter, t, sum(d) AS d FROM p GROUP BY 1, 2),
r AS (SELECT adapter, t, sum(d) OVER (PARTITION BY adapter ORDER BY t ROWS UNBOUNDED PRECEDING) AS c FROM n)
SELECT adapter, max(c)::BIGINT AS peak, make_timestamp(arg_min(t, (-c, t))) AS peak_at FROM r GROUP BY 1
