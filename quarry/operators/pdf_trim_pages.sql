SELECT source_id, page_idx,
       CASE WHEN length(text) > 2000 THEN substring(text, 1, 2000) ELSE text END AS text,
       length(text) > 2000 AS text_truncated,
       CASE WHEN length(text) > 2000 THEN length(text) END::INT AS text_original_length,
       CASE WHEN length(text) > 2000 THEN length(text) - 2000 END::INT AS text_trimmed_characters
FROM pdf_pages
