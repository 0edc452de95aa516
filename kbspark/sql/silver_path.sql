-- Silver name of each '.html' object: drop 5 characters and the folders, then silver/{stem}.txt.
SELECT blob_path, 'silver/' || regexp_extract(left(blob_path, length(blob_path) - 5), '[^/]*$') || '.txt' AS silver_path
FROM bronze_objects
WHERE ends_with(lower(blob_path), '.html')
