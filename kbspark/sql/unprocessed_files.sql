-- Listed objects whose file name equals no non-NULL ledger name.
WITH listing AS (
  SELECT regexp_extract(blob_path, '[^/]*$') AS file_name, blob_path
  FROM text_objects
  WHERE starts_with(blob_path, 'knowledge_base') AND ends_with(lower(blob_path), '.txt'))
SELECT file_name, blob_path FROM listing
WHERE file_name NOT IN (SELECT file_name FROM ledger WHERE file_name IS NOT NULL)
