-- Per silver name, the candidate with the smallest path and the number of candidates.
SELECT silver_path, min(blob_path) AS blob_path, CAST(count(*) AS INTEGER) AS n_candidates FROM (
  SELECT blob_path, 'silver/' || regexp_extract(left(blob_path, length(blob_path) - 5), '[^/]*$') || '.txt' AS silver_path
  FROM bronze_objects
  WHERE starts_with(blob_path, 'bronze') AND ends_with(lower(blob_path), '.html'))
GROUP BY silver_path
