WITH c AS (
  SELECT id, list_filter([
    CASE WHEN status IS NULL OR status NOT IN ('success', 'error') THEN 'bad_status' END,
    CASE WHEN status = 'success' AND payload_metadata IS NULL THEN 'success_without_metadata' END,
    CASE WHEN status = 'success' AND error_details IS NOT NULL THEN 'success_with_error' END,
    CASE WHEN status = 'error' AND error_details IS NULL THEN 'error_without_details' END,
    CASE WHEN status = 'error' AND payload_metadata IS NOT NULL THEN 'error_with_metadata' END,
    CASE WHEN validation_summary.error_count IS DISTINCT FROM len(validation_summary.errors)
           OR validation_summary.warning_count IS DISTINCT FROM len(validation_summary.warnings)
         THEN 'count_mismatch' END,
    CASE WHEN payload_metadata IS NOT NULL AND payload_metadata.source_id IS DISTINCT FROM source_id
         THEN 'metadata_mismatch' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM attempts
)
SELECT id, problems FROM c WHERE len(problems) > 0
