WITH a AS (
  SELECT lower(trim(adapter_type)) AS adapter, (epoch_us(created_at) // 300000000) * 300000000 AS w,
         status = 'error' AS e
  FROM attempts
), g AS (
  SELECT w, adapter, count(*) AS attempts, count(*) FILTER (WHERE e) AS errors FROM a GROUP BY 1, 2
  UNION ALL
  SELECT w, NULL, count(*), count(*) FILTER (WHERE e) FROM a GROUP BY 1
)
SELECT make_timestamp(w) AS window_start, adapter, attempts, errors, errors / attempts AS ratio FROM g
