SELECT id, coalesce(payload_metadata.correlation_id, correlation_id) AS correlation_id,
       coalesce(payload_metadata.source_id, source_id) AS source_id,
       coalesce(payload_metadata.adapter_type, adapter_type) AS adapter, 'success' AS status, duration_ms,
       validation_summary.is_valid AS is_valid, validation_summary.error_count AS error_count,
       validation_summary.warning_count AS warning_count,
       coalesce(cardinality(validation_summary.metrics), 0)::INT AS metric_count
FROM attempts WHERE status = 'success'
