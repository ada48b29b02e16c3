WITH s AS (
  SELECT lower(trim(adapter_type)) AS adapter,
         sum(coalesce(len(validation_summary.errors), 0)) AS e,
         sum(coalesce(len(validation_summary.warnings), 0)) AS w
  FROM attempts WHERE status = 'success' GROUP BY 1
)
SELECT adapter, 'error' AS kind, 'general' AS category, e::BIGINT AS issues FROM s WHERE e > 0
UNION ALL
SELECT adapter, 'warning', 'general', w::BIGINT FROM s WHERE w > 0
