WITH a AS (
  SELECT lower(trim(adapter_type)) AS adapter,
         CASE WHEN status = 'error' AND error_details.error_type = 'CircuitBreakerOpenError' THEN 'blocked' ELSE status END AS status
  FROM attempts
)
SELECT adapter, status, count(*) AS attempts FROM a GROUP BY ROLLUP (adapter, status)
