SELECT source_id, table_idx, row_idx, list(text ORDER BY col_idx) AS cells, count(*)::INT AS cell_count
FROM table_cells GROUP BY 1, 2, 3
