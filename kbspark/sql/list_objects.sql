-- Article bucket listing: string prefix 'knowledge_base', '.txt' in any case.
SELECT regexp_extract(blob_path, '[^/]*$') AS file_name, blob_path
FROM text_objects
WHERE starts_with(blob_path, 'knowledge_base') AND ends_with(lower(blob_path), '.txt')
