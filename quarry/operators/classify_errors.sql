SELECT id, error_details.error_type AS error_type,
  CASE error_details.error_type
    WHEN 'CircuitBreakerOpenError' THEN 'circuit_open'
    WHEN 'ConfigurationError' THEN 'configuration'
    WHEN 'AdapterNotFoundError' THEN 'configuration'
    WHEN 'AuthenticationError' THEN 'authentication'
    WHEN 'ValidationError' THEN 'validation'
    WHEN 'TransformationError' THEN 'transformation'
    WHEN 'CollectionError' THEN 'collection'
    ELSE CASE WHEN error_details.exception_module = 'ingest.errors' THEN 'application' ELSE 'unexpected' END
  END AS classification,
  false AS retryable,
  coalesce(nullif(error_details.message, ''), error_details.error_type) AS message
FROM attempts WHERE status = 'error'
