-- Raw answer of each distinct classifier reply; NULL for failed replies.
WITH r AS (SELECT DISTINCT * FROM model_replies WHERE model = 'classifier'),
ok AS (
  SELECT blob_path, replied_at,
    http_status = 200 AND body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{') AS good,
    body
  FROM r)
SELECT blob_path, replied_at,
  CASE WHEN good AND NOT coalesce(json_type(body, '$.candidates') = 'ARRAY' AND json_array_length(body, '$.candidates') = 0, false)
       THEN lower(regexp_replace(
              coalesce(json_extract_string(body, '$.candidates[0].content.parts[0].text'), ''),
              '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g'))
  END AS raw
FROM ok
