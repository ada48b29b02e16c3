SELECT make_timestamp((epoch_us(created_at) // 300000000) * 300000000) AS window_start,
       lower(regexp_replace(adapter_type, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS adapter_type,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_ratio,
       coalesce(sum(duration_ms / 1000.0), 0.0) AS duration_sum_s,
       count(*) FILTER (WHERE duration_ms <= 1000) AS le_1s,
       count(*) FILTER (WHERE duration_ms <= 10000) AS le_10s
FROM attempts GROUP BY 1, 2
