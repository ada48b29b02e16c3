WITH f AS (
  SELECT request_id, arg_max(url, (attempt, response_id)) AS url,
         arg_max(status_code, (attempt, response_id)) AS status, count(*) AS n
  FROM http_responses GROUP BY 1
), h AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''),
         ':[^:]*$', '')) AS host, n, status FROM f
)
SELECT host, count(*) AS requests, count(*) FILTER (WHERE n > 1) AS retried, sum(n)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 200) AS final_ok, count(*) FILTER (WHERE status = 200) / count(*) AS ok_ratio
FROM h GROUP BY 1
