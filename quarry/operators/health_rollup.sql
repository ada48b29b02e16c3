WITH c AS (
  SELECT service, component, checked_at, check_id,
         make_date(1970, 1, 1) + (epoch_us(checked_at) // 86400000000)::INT AS day,
         CASE lower(regexp_replace(status, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
           WHEN 'healthy' THEN 0 WHEN 'degraded' THEN 1 ELSE 2 END AS sev
  FROM health_checks
), last_day AS (SELECT max(day) AS d FROM c),
firsts AS (SELECT service, component, min(day) AS d0 FROM c GROUP BY 1, 2),
grid AS (
  SELECT f.service, f.component, CAST(g.day AS DATE) AS day
  FROM firsts f, last_day l, generate_series(f.d0::TIMESTAMP, l.d::TIMESTAMP, INTERVAL 1 DAY) AS g(day)
), latest AS (
  SELECT g.service, g.component, g.day,
         (SELECT c2.sev FROM c c2 WHERE c2.service = g.service AND c2.component = g.component AND c2.day <= g.day
          ORDER BY c2.checked_at DESC, c2.check_id DESC LIMIT 1) AS sev
  FROM grid g
)
SELECT service, day, CASE max(sev) WHEN 0 THEN 'healthy' WHEN 1 THEN 'degraded' ELSE 'unhealthy' END AS overall,
       count(*)::INT AS components_seen
FROM latest GROUP BY service, day
