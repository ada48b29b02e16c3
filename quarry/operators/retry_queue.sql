WITH f AS (
  SELECT id, source_id, error_details.error_type AS error_type, coalesce(error_details.retries, 0) AS r
  FROM attempts WHERE status = 'error'
)
SELECT id, source_id, error_type,
  CASE WHEN error_type = 'CollectionError' AND r < 3 THEN 'retry' ELSE 'dead_letter' END AS action,
  CASE WHEN error_type = 'CollectionError' AND r < 3 THEN floor(least(30 * pow(2, r), 300))::INT END AS countdown_s,
  CASE WHEN error_type = 'CollectionError' AND r < 3 THEN (r + 1)::INT END AS next_retries
FROM f
