WITH pg AS (
  SELECT DISTINCT ON (source_id, page_idx) source_id, page_idx,
         coalesce(length(text), 0) AS chars,
         coalesce(len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')), 0) AS words,
         coalesce(len(tables), 0) AS tbl, coalesce(len(images), 0) AS img, error IS NOT NULL AS failed
  FROM pdf_pages
), agg AS (
  SELECT source_id, count(*) AS pages, sum(chars) AS chars, sum(words) AS words, sum(tbl) AS tables,
         sum(img) AS images, count(*) FILTER (WHERE failed) AS failed
  FROM pg GROUP BY source_id
), d AS (
  SELECT dp.source_id, coalesce(dp.is_encrypted, false) AS enc, coalesce(a.pages, 0) AS pages,
         coalesce(a.chars, 0) AS chars, coalesce(a.words, 0) AS words, coalesce(a.tables, 0) AS tables,
         coalesce(a.images, 0) AS images, coalesce(a.failed, 0) AS failed
  FROM doc_properties dp LEFT JOIN agg a USING (source_id) WHERE dp.doc_format = 'pdf'
)
SELECT source_id, pages::INT AS total_pages, chars::BIGINT AS total_text_chars, words::BIGINT AS total_words,
       tables::INT AS table_count, images::INT AS image_count, failed::INT AS failed_pages,
       (CASE WHEN pages = 0 THEN 0.0 ELSE chars / pages END)::DOUBLE AS avg_chars_per_page,
       NOT (pages < 1 OR chars = 0 OR words < 20) AS is_valid,
       (failed + (images > 0 AND chars = 0)::INT + enc::INT)::INT AS warning_count
FROM d
