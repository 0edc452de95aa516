-- Distinct recorded replies counted per model and outcome.
WITH r AS (SELECT DISTINCT blob_path, model, http_status, body, replied_at FROM model_replies),
o AS (
  SELECT blob_path, model,
    CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN NOT coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false) THEN 'not_json_object'
      WHEN model = 'classifier' AND coalesce(json_type(body, '$.candidates') = 'ARRAY' AND json_array_length(body, '$.candidates') = 0, false) THEN 'no_candidates'
      WHEN model = 'classifier' AND coalesce(regexp_replace(json_extract_string(body, '$.candidates[0].content.parts[0].text'),
             '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '' THEN 'empty_answer'
      WHEN model = 'classifier' THEN 'ok'
      WHEN model = 'embedder' AND NOT coalesce(len(try_cast(json_extract(body, '$.embedding.values') AS FLOAT[])) > 0, false) THEN 'no_vector'
      WHEN model = 'embedder' AND len(try_cast(json_extract(body, '$.embedding.values') AS FLOAT[])) <> 768 THEN 'other_size'
      WHEN model = 'embedder' THEN 'ok'
      ELSE 'unknown_model'
    END AS outcome
  FROM r)
SELECT model, outcome, count(*) AS n_replies, count(DISTINCT blob_path) AS n_objects FROM o GROUP BY model, outcome
