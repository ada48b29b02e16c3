SELECT response_id, status_code, coalesce(octet_length(content), 0)::BIGINT AS content_length,
       CASE WHEN coalesce(list_contains(list_transform(map_keys(headers), lambda k: lower(k)), 'content-type'), false) THEN []::VARCHAR[]
            ELSE ['Content-Type'] END AS missing_headers,
       ((status_code <> 200)::INT + (coalesce(octet_length(content), 0) < 1)::INT
        + (NOT coalesce(list_contains(list_transform(map_keys(headers), lambda k: lower(k)), 'content-type'), false))::INT)::INT AS error_count,
       (coalesce(octet_length(content), 0) > 1048576)::INT AS warning_count,
       status_code = 200 AND coalesce(octet_length(content), 0) >= 1
         AND coalesce(list_contains(list_transform(map_keys(headers), lambda k: lower(k)), 'content-type'), false) AS is_valid
FROM http_responses WHERE status_code IS NOT NULL
