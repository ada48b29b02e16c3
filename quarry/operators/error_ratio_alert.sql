WITH a AS (
  SELECT epoch_us(created_at) AS us, (status = 'error')::INT AS err FROM attempts
), bounds AS (
  SELECT ceil(min(us) / 30000000.0)::BIGINT * 30000000 AS first_t, floor(max(us) / 30000000.0)::BIGINT * 30000000 AS last_t
  FROM a
), grid AS (
  SELECT g.t FROM bounds, generate_series(bounds.first_t, bounds.last_t, 30000000) AS g(t)
), sums AS (
  SELECT grid.t, count(*) AS n, sum(a.err) AS e
  FROM grid JOIN a ON a.us > grid.t - 300000000 AND a.us <= grid.t GROUP BY grid.t
), h AS (
  SELECT t FROM sums WHERE n >= 1 AND e / n > 0.10
), starts AS (
  SELECT t, row_number() OVER (ORDER BY t) AS rn FROM h WHERE t - 30000000 NOT IN (SELECT t FROM h)
), ends AS (
  SELECT t + 30000000 AS t, row_number() OVER (ORDER BY t) AS rn FROM h WHERE t + 30000000 NOT IN (SELECT t FROM h)
)
SELECT make_timestamp(s.t) AS pending_since, make_timestamp(s.t + 300000000) AS firing_since,
       CASE WHEN e.t <= (SELECT last_t FROM bounds) THEN make_timestamp(e.t) END AS resolved_at
FROM starts s JOIN ends e USING (rn)
WHERE s.t + 300000000 <= e.t - 30000000
