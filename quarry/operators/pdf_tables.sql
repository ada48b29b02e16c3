WITH t AS (SELECT source_id, page_idx, unnest(tables) AS tbl, generate_subscripts(tables, 1) - 1 AS table_idx FROM pdf_pages),
r AS (SELECT source_id, page_idx, table_idx, unnest(tbl) AS rw, generate_subscripts(tbl, 1) - 1 AS row_idx FROM t)
SELECT source_id, page_idx, table_idx::INT AS table_idx, row_idx::INT AS row_idx,
       (generate_subscripts(rw, 1) - 1)::INT AS col_idx, unnest(rw) AS value
FROM r
