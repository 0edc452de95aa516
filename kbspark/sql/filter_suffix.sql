-- Suffix rules per stage: case-blind '.html' and '.txt', exact '.json'.
SELECT 'bronze' AS source, blob_path AS path FROM bronze_objects WHERE ends_with(lower(blob_path), '.html')
UNION ALL
SELECT 'text', blob_path FROM text_objects WHERE ends_with(lower(blob_path), '.txt')
UNION ALL
SELECT 'ticket', file_name FROM ticket_results WHERE ends_with(file_name, '.json')
