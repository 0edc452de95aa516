-- Prompt, preview and log cuts in code points.
SELECT blob_path, substring(t, 1, 1000) AS prompt_text, substring(t, 1, 500) AS preview,
       substring(t, 1, 100) AS log_text
FROM (SELECT blob_path, coalesce(try(decode(content)), '') AS t FROM text_objects)
