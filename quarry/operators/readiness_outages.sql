WITH c AS (
  SELECT service, component, checked_at AS t,
         arg_max((coalesce(lower(trim(status, E' \t\n\r')), '') NOT IN ('healthy', 'degraded'))::INT, check_id) AS down
  FROM health_checks WHERE component IN ('database', 'redis', 'kafka', 'worker_pool') GROUP BY ALL
), instants AS (SELECT DISTINCT service, t FROM c),
components AS (SELECT DISTINCT service, component FROM c),
state AS (
  SELECT i.service, i.t, k.component,
         (SELECT arg_max(c.down, c.t) FROM c
          WHERE c.service IS NOT DISTINCT FROM i.service AND c.component = k.component AND c.t <= i.t) AS down
  FROM instants i JOIN components k ON k.service IS NOT DISTINCT FROM i.service
), service_state AS (
  SELECT service, t, coalesce(max(down), 0) AS down, list(component) FILTER (WHERE down = 1) AS failed FROM state GROUP BY ALL
), marked AS (
  SELECT *, sum((down = 0)::INT) OVER (PARTITION BY service ORDER BY t) AS recoveries FROM service_state
)
SELECT service, min(t) FILTER (WHERE down = 1) AS started_at,
       (SELECT min(n.t) FROM marked n
        WHERE n.service IS NOT DISTINCT FROM m.service AND n.recoveries = m.recoveries + 1) AS ended_at,
       list_sort(list_distinct(flatten(list(failed) FILTER (WHERE down = 1)))) AS failed_components
FROM marked m GROUP BY service, recoveries HAVING max(down) = 1
