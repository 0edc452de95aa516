-- Ordered substring rules over the raw answer.
WITH r AS (SELECT DISTINCT * FROM model_replies WHERE model = 'classifier'),
ok AS (
  SELECT blob_path, replied_at,
    http_status = 200 AND body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{') AS good,
    body
  FROM r),
raw AS (
  SELECT blob_path, replied_at,
    CASE WHEN good AND NOT coalesce(json_type(body, '$.candidates') = 'ARRAY' AND json_array_length(body, '$.candidates') = 0, false)
         THEN lower(coalesce(json_extract_string(body, '$.candidates[0].content.parts[0].text'), '')) END AS raw
  FROM ok)
SELECT blob_path, replied_at, CASE WHEN contains(raw, 'legisla') THEN 'legislacao' ELSE 'sistema' END AS label
FROM raw
