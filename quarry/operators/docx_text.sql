WITH p AS (
  SELECT DISTINCT source_id, para_idx, text FROM paragraphs
), s AS (
  SELECT source_id, para_idx,
         regexp_replace(text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
  FROM p
)
SELECT source_id, coalesce(string_agg(t, chr(10) ORDER BY para_idx, t) FILTER (WHERE t <> ''), '') AS text,
       (count(*) FILTER (WHERE t <> ''))::INT AS paragraph_count
FROM s GROUP BY source_id
