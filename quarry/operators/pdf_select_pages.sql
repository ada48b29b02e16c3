SELECT source_id, page_idx, page_number FROM (
  SELECT source_id, page_idx, row_number() OVER (PARTITION BY source_id ORDER BY page_idx)::INT AS page_number
  FROM (SELECT DISTINCT source_id, page_idx FROM pdf_pages) WHERE page_idx >= 1 AND page_idx < 6
) WHERE page_number <= 3
