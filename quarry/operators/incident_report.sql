WITH a AS (
  SELECT epoch_us(created_at) AS us, (status = 'error')::INT AS err FROM attempts
), bounds AS (
  SELECT ceil(min(us) / 30000000.0)::BIGINT * 30000000 AS first_t, floor(max(us) / 30000000.0)::BIGINT * 30000000 AS last_t
  FROM a
), grid AS (
  SELECT g.t FROM bounds, generate_series(bounds.first_t, bounds.last_t, 30000000) AS g(t)
), h AS (
  SELECT grid.t FROM grid JOIN a ON a.us > grid.t - 300000000 AND a.us <= grid.t
  GROUP BY grid.t HAVING sum(a.err) / count(*) > 0.10
), spans AS (
  SELECT s.t AS begin, (SELECT min(e.t) + 30000000 FROM h e WHERE e.t >= s.t AND e.t + 30000000 NOT IN (SELECT t FROM h)) AS stop
  FROM h s WHERE s.t - 30000000 NOT IN (SELECT t FROM h)
), alerts AS (
  SELECT make_timestamp(begin) AS pending_since,
         CASE WHEN stop <= (SELECT last_t FROM bounds) THEN make_timestamp(stop) END AS resolved_at
  FROM spans WHERE begin + 300000000 <= stop - 30000000
), hit AS (
  SELECT pending_since, source_id, status, lower(trim(adapter_type, E' \t\n\r')) AS adapter, error_details.error_type AS error_type
  FROM alerts JOIN attempts
    ON created_at > pending_since - INTERVAL 5 MINUTE AND (resolved_at IS NULL OR created_at < resolved_at)
)
SELECT pending_since, resolved_at,
       (SELECT count(*) FROM hit h WHERE h.pending_since = r.pending_since) AS attempts,
       (SELECT count(*) FROM hit h WHERE h.pending_since = r.pending_since AND status = 'error') AS errors,
       (SELECT count(DISTINCT source_id) FROM hit h WHERE h.pending_since = r.pending_since AND status = 'error') AS failed_sources,
       (SELECT adapter FROM hit h WHERE h.pending_since = r.pending_since AND status = 'error' AND adapter IS NOT NULL
        GROUP BY adapter ORDER BY count(*) DESC, adapter LIMIT 1) AS worst_adapter,
       (SELECT error_type FROM hit h WHERE h.pending_since = r.pending_since AND status = 'error' AND error_type IS NOT NULL
        GROUP BY error_type ORDER BY count(*) DESC, error_type LIMIT 1) AS top_error_type,
       coalesce((SELECT list_sort(list(DISTINCT component)) FROM health_checks
                 WHERE checked_at > r.pending_since - INTERVAL 5 MINUTE AND (r.resolved_at IS NULL OR checked_at < r.resolved_at)
                   AND coalesce(lower(trim(status, E' \t\n\r')), '') NOT IN ('healthy', 'degraded')), []) AS unhealthy_components
FROM alerts r
