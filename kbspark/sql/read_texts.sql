-- Whole objects as UTF-8 text; NULL or invalid bytes give ''.
SELECT blob_path, t AS text, CAST(length(t) AS INTEGER) AS n_chars
FROM (SELECT blob_path, coalesce(try(decode(content)), '') AS t FROM text_objects)
