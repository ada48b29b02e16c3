WITH r AS (
  SELECT response_id, method, status_code, attempt, fetched_at,
         trim((list_filter(map_entries(headers), lambda e: lower(e.key) = 'retry-after'))[1].value) AS ra
  FROM http_responses
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(ra, '[0-9]+') THEN ra::DOUBLE END AS secs,
         try_strptime(regexp_replace(ra, '^[A-Za-z]{3},\s*', ''), '%d %b %Y %H:%M:%S %Z') AS when_ts
  FROM r
), s AS (
  SELECT *,
         coalesce(secs, CASE WHEN when_ts IS NOT NULL
                             THEN greatest((epoch_us(when_ts) - epoch_us(fetched_at)) / 1000000.0, 0.0) END) AS retry_after_s,
         upper(method) IN ('GET', 'HEAD', 'OPTIONS')
           AND (status_code IS NULL OR status_code IN (429, 500, 502, 503, 504)) AND attempt < 3 AS retryable,
         least(0.5 * pow(2.0, attempt - 1), 10.0) AS backoff
  FROM p
)
SELECT response_id, retryable, retry_after_s,
       CASE WHEN retryable THEN greatest(backoff, coalesce(retry_after_s, backoff)) END AS delay_s
FROM s
