SELECT error_details.error_type AS error_type, count(*) AS errors
FROM attempts WHERE status = 'error' GROUP BY 1
