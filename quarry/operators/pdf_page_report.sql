SELECT source_id, page_idx, (page_idx + 1)::INT AS page_number, length(text)::INT AS text_length,
       length(text) > 2000 AS text_truncated, coalesce(len(tables), 0)::INT AS table_count,
       coalesce(len(images), 0)::INT AS image_count, width, height, elapsed_s > 5 AS slow, error IS NOT NULL AS failed
FROM pdf_pages
