SELECT DISTINCT kafka_partition, msg_offset, correlation_id, source_id, adapter, status, duration_ms,
       try_cast(event_time AS TIMESTAMPTZ) AS event_ts
FROM completion_events
WHERE try_cast(event_time AS TIMESTAMPTZ) IS NOT NULL
