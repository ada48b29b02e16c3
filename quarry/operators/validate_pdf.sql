WITH p AS (
  SELECT source_id, count(*) AS pages, sum(length(text)) AS chars,
         sum(len(regexp_extract_all(text, '[^\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS words,
         sum(coalesce(len(tables), 0)) AS tables, sum(coalesce(len(images), 0)) AS images,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed
  FROM pdf_pages GROUP BY 1
), d AS (
  SELECT d.source_id, coalesce(d.is_encrypted, false) AS enc, coalesce(pages, 0) AS pages, coalesce(chars, 0) AS chars,
         coalesce(words, 0) AS words, coalesce(tables, 0) AS tables, coalesce(images, 0) AS images,
         coalesce(failed, 0) AS failed
  FROM doc_properties d LEFT JOIN p USING (source_id) WHERE d.doc_format = 'pdf'
)
SELECT source_id, pages::INT AS page_count, chars::BIGINT AS total_text_chars, words::BIGINT AS total_words,
       tables::INT AS table_count, images > 0 AS has_images, enc AS is_encrypted,
       list_filter([
         CASE WHEN pages < 1 THEN 'Document has ' || pages || ' pages, minimum required: 1' END,
         CASE WHEN chars = 0 THEN 'Document contains no extractable text' END,
         CASE WHEN words < 20 THEN 'Document has ' || words || ' words, minimum required: 20' END
       ], lambda x: x IS NOT NULL) AS errors,
       (failed + CASE WHEN images > 0 AND chars = 0 THEN 1 ELSE 0 END + CASE WHEN enc THEN 1 ELSE 0 END)::INT AS warning_count,
       pages >= 1 AND chars > 0 AND words >= 20 AS is_valid
FROM d
