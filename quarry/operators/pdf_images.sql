WITH i AS (SELECT source_id, page_idx, unnest(images) AS b, generate_subscripts(images, 1) - 1 AS image_idx FROM pdf_pages)
SELECT source_id, page_idx, image_idx::INT AS image_idx, b.x0 AS x0, b.y0 AS y0, b.x1 AS x1, b.y1 AS y1,
       b.x1 - b.x0 AS width, b.y1 - b.y0 AS height
FROM i
