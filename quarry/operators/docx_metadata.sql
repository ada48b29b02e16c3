SELECT source_id, author, title, subject, keywords,
       CASE WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
            THEN try_cast(created AS TIMESTAMPTZ) END AS created_ts,
       CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
            THEN try_cast(modified AS TIMESTAMPTZ) END AS modified_ts
FROM doc_properties WHERE doc_format = 'docx'
