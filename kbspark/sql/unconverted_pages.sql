-- Candidate pages whose silver object does not exist yet.
SELECT blob_path, silver_path FROM (
  SELECT blob_path, 'silver/' || regexp_extract(left(blob_path, length(blob_path) - 5), '[^/]*$') || '.txt' AS silver_path
  FROM bronze_objects
  WHERE starts_with(blob_path, 'bronze') AND ends_with(lower(blob_path), '.html'))
WHERE silver_path NOT IN (SELECT blob_path FROM text_objects)
