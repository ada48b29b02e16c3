WITH g AS (
  SELECT request_id, body, payload_id,
         row_number() OVER (PARTITION BY request_id, body ORDER BY received_at, payload_id) AS rn,
         count(*) OVER (PARTITION BY request_id, body) AS copies
  FROM payloads
)
SELECT k.payload_id AS kept_payload_id, k.copies::INT AS copies,
       coalesce((SELECT list(d.payload_id ORDER BY d.payload_id) FROM g d
                 WHERE d.request_id = k.request_id AND d.body = k.body AND d.rn > 1), []::BIGINT[]) AS dropped
FROM g k WHERE k.rn = 1
