WITH p AS (
  SELECT DISTINCT source_id, para_idx, text FROM paragraphs
), agg AS (
  SELECT source_id, count(*) AS raw,
         regexp_replace(string_agg(text, chr(10) ORDER BY para_idx, text), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS joined
  FROM p GROUP BY source_id
), tb AS (
  SELECT source_id, count(DISTINCT table_idx) AS tables FROM table_cells GROUP BY source_id
), d AS (
  SELECT dp.source_id, coalesce(a.raw, 0) AS raw, coalesce(a.joined, '') AS joined, coalesce(tb.tables, 0) AS tables
  FROM doc_properties dp LEFT JOIN agg a USING (source_id) LEFT JOIN tb USING (source_id)
  WHERE dp.doc_format = 'docx'
), f AS (
  SELECT *, length(joined) AS chars, len(regexp_extract_all(joined, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words FROM d
), e AS (
  SELECT *, list_filter([
           CASE WHEN chars = 0 THEN 'Document contains no text content' END,
           CASE WHEN raw < 3 THEN format('Document has {} paragraphs, minimum required: 3', raw) END,
           CASE WHEN words < 10 THEN format('Document has {} words, minimum required: 10', words) END,
           CASE WHEN tables = 0 THEN 'Document contains no tables but require_tables is True' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM f
)
SELECT source_id, raw::INT AS paragraph_count, tables::INT AS table_count, chars::INT AS text_length_chars,
       words::INT AS word_count, errors,
       CASE WHEN raw = 0 AND tables > 0 THEN ['Document contains only tables, no text paragraphs']
            ELSE []::VARCHAR[] END AS warnings,
       len(errors) = 0 AS is_valid
FROM e
