-- Label of every text object from its chosen classifier reply.
WITH texts AS (
  SELECT blob_path, coalesce(try(decode(content)), '') AS text FROM text_objects),
marked AS (
  SELECT blob_path, text, NOT regexp_matches(text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AS blank FROM texts),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY blob_path, model ORDER BY replied_at, body IS NULL, body, http_status) AS rn
  FROM (SELECT DISTINCT * FROM model_replies)),
c AS (
  SELECT blob_path,
    http_status = 200 AND body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{')
      AND coalesce(CASE WHEN json_valid(body) THEN json_array_length(body, '$.candidates') != 0 OR json_type(body, '$.candidates') != 'ARRAY' END, true) AS good, body
  FROM picked WHERE rn = 1 AND model = 'classifier'),
e AS (
  SELECT blob_path,
    CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{')
         THEN try_cast(json_extract(body, '$.embedding.values') AS FLOAT[]) END AS vec
  FROM picked WHERE rn = 1 AND model = 'embedder'),
enriched AS (
  SELECT m.blob_path, m.text, m.blank,
    CASE WHEN m.blank OR NOT coalesce(c.good, false) THEN 'sistema'
         WHEN contains(lower(coalesce(json_extract_string(c.body, '$.candidates[0].content.parts[0].text'), '')), 'legisla')
         THEN 'legislacao' ELSE 'sistema' END AS classification,
    CASE WHEN m.blank THEN false ELSE NOT coalesce(c.good, false) END AS classify_error,
    CASE WHEN NOT m.blank AND len(e.vec) > 0 THEN e.vec ELSE list_transform(range(768), lambda x: 0.0::FLOAT) END AS embedding,
    CASE WHEN m.blank THEN false ELSE NOT coalesce(len(e.vec) > 0, false) END AS embed_error
  FROM marked m LEFT JOIN c USING (blob_path) LEFT JOIN e USING (blob_path))
SELECT blob_path, classification, classify_error FROM enriched
