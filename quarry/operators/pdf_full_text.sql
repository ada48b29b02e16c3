SELECT source_id, coalesce(string_agg(text, chr(10) || chr(10) ORDER BY page_idx) FILTER (WHERE text <> ''), '') AS full_text
FROM pdf_pages GROUP BY 1
