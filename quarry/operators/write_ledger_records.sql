SELECT make_date(1970, 1, 1) + (epoch_us(created_at) // 86400000000)::INT AS day, adapter_type,
       count(*) AS row_count, count(*) FILTER (WHERE status = 'error') AS error_rows
FROM (SELECT DISTINCT ON (id) * FROM attempts) GROUP BY 1, 2
