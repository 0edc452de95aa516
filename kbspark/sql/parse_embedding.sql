-- Vector of each distinct embedder reply, or 768 zeros when the reply gives none.
WITH r AS (SELECT DISTINCT * FROM model_replies WHERE model = 'embedder'),
v AS (
  SELECT blob_path, replied_at,
    CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{')
         THEN try_cast(json_extract(body, '$.embedding.values') AS FLOAT[]) END AS vec
  FROM r)
SELECT blob_path, replied_at,
  CASE WHEN len(vec) > 0 THEN vec ELSE list_transform(range(768), lambda x: 0.0::FLOAT) END AS vector,
  NOT coalesce(len(vec) > 0, false) AS failed,
  CAST(CASE WHEN len(vec) > 0 THEN len(vec) ELSE 768 END AS INTEGER) AS dim
FROM v
