-- Distinct ledger rows with their issues, in a fixed order.
WITH rows AS (
  SELECT file_name, classification, processed_at, count(*) AS n_copies
  FROM ledger GROUP BY ALL),
listing AS (
  SELECT DISTINCT regexp_extract(blob_path, '[^/]*$') AS file_name FROM text_objects
  WHERE starts_with(blob_path, 'knowledge_base') AND ends_with(lower(blob_path), '.txt')),
near AS (
  SELECT DISTINCT lower(regexp_replace(file_name,
    '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm
  FROM listing),
checked AS (
  SELECT r.*,
    r.file_name IN (SELECT file_name FROM listing) AS exact,
    lower(regexp_replace(r.file_name,
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
      IN (SELECT norm FROM near) AS close
  FROM rows r),
issues AS (
  SELECT file_name, classification, processed_at, n_copies,
    list_filter([
      CASE WHEN file_name IS NULL THEN 'null_name' END,
      CASE WHEN file_name IS NOT NULL AND NOT exact AND close THEN 'name_variant' END,
      CASE WHEN file_name IS NOT NULL AND NOT exact AND NOT close THEN 'unknown_name' END,
      CASE WHEN processed_at IS NULL OR trim(processed_at) = '' THEN 'missing_time' END,
      CASE WHEN trim(processed_at) <> '' AND try_strptime(processed_at, '%Y-%m-%dT%H:%M:%S.%g%z') IS NULL THEN 'bad_time' END,
      CASE WHEN n_copies > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL) AS issues
  FROM checked)
SELECT * FROM issues WHERE len(issues) > 0
