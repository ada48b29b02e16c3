SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS window_start,
       lower(trim(adapter_type)) AS adapter, count(*) AS attempts,
       count(*) FILTER (WHERE duration_ms > 10000 AND duration_ms <= 30000) AS warning_violations,
       count(*) FILTER (WHERE duration_ms > 30000) AS critical_violations,
       1 - (count(*) FILTER (WHERE duration_ms > 10000)) / count(*) AS compliance
FROM attempts WHERE duration_ms IS NOT NULL GROUP BY 1, 2
