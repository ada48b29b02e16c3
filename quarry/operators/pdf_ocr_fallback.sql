SELECT source_id, page_idx, text,
       regexp_replace(text, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '' AS needs_ocr, false AS ocr_used,
       CASE WHEN regexp_replace(text, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '' THEN 'no OCR result' END AS ocr_error
FROM pdf_pages
