WITH l AS (
  SELECT correlation_id, count(*) AS ledger_rows FROM attempts
  WHERE status = 'success' AND correlation_id IS NOT NULL GROUP BY 1
), e AS (
  SELECT correlation_id, count(*) AS deliveries, count(DISTINCT (kafka_partition, msg_offset)) AS distinct_messages
  FROM completion_events WHERE correlation_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.correlation_id, e.correlation_id) AS correlation_id, coalesce(ledger_rows, 0) AS ledger_rows,
       coalesce(deliveries, 0) AS deliveries, coalesce(distinct_messages, 0) AS distinct_messages,
       CASE WHEN coalesce(ledger_rows, 0) > 0 AND coalesce(deliveries, 0) = 0 THEN 'missing_event'
            WHEN coalesce(ledger_rows, 0) = 0 THEN 'orphan_event'
            WHEN deliveries > distinct_messages THEN 'redelivered' ELSE 'matched' END AS state
FROM l FULL OUTER JOIN e ON l.correlation_id = e.correlation_id
