WITH t AS (
  SELECT source_id, error_details.error_type AS et, count(*) AS n
  FROM attempts WHERE status = 'error' AND error_details.error_type IS NOT NULL GROUP BY 1, 2
), top AS (SELECT source_id, arg_min(et, (-n, et)) AS top_error_type FROM t GROUP BY 1)
SELECT a.source_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_ratio,
       max(created_at) FILTER (WHERE status = 'success') AS last_success_at, any_value(top.top_error_type) AS top_error_type
FROM attempts a LEFT JOIN top USING (source_id) GROUP BY a.source_id
