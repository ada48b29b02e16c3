WITH p AS (
  SELECT DISTINCT source_id, para_idx, text FROM paragraphs
), s AS (
  SELECT source_id, para_idx, regexp_replace(text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM p
), agg AS (
  SELECT source_id, count(*) AS raw,
         coalesce(string_agg(t, chr(10) ORDER BY para_idx, t) FILTER (WHERE t <> ''), '') AS text,
         count(*) FILTER (WHERE t <> '') AS kept,
         coalesce(sum(len(regexp_extract_all(t, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))), 0) AS words
  FROM s GROUP BY source_id
), tb AS (
  SELECT source_id, count(DISTINCT table_idx) AS tables FROM table_cells GROUP BY source_id
), d AS (
  SELECT dp.source_id, dp.author, dp.title, coalesce(a.text, '') AS text, coalesce(a.kept, 0) AS kept,
         coalesce(a.raw, 0) AS raw, coalesce(tb.tables, 0) AS tables, coalesce(a.words, 0) AS words
  FROM doc_properties dp LEFT JOIN agg a USING (source_id) LEFT JOIN tb USING (source_id)
  WHERE dp.doc_format = 'docx'
)
SELECT source_id, text, kept::INT AS paragraph_count, raw::INT AS raw_paragraph_count, tables::INT AS table_count,
       words::INT AS word_count,
       ((text = '')::INT + (raw < 3)::INT + (words < 10)::INT) = 0 AS is_valid,
       ((text = '')::INT + (raw < 3)::INT + (words < 10)::INT)::INT AS error_count,
       (raw = 0 AND tables > 0)::INT AS warning_count, author, title
FROM d
