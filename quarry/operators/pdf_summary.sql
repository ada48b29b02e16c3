SELECT source_id, count(*)::INT AS total_pages, sum(least(length(text), 2000))::BIGINT AS total_text_length,
       sum(coalesce(len(tables), 0))::INT AS total_tables, sum(coalesce(len(images), 0))::INT AS total_images,
       sum(least(length(text), 2000)) / count(*) AS avg_text_per_page,
       count(*) FILTER (WHERE length(text) > 2000)::INT AS truncated_pages,
       sum(greatest(length(text) - 2000, 0))::BIGINT AS trimmed_characters
FROM pdf_pages GROUP BY 1
