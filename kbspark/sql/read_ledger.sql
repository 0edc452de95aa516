-- Ledger rows with processed_at parsed from text with a zone offset; bad text gives NULL.
SELECT file_name, classification,
       try_strptime(processed_at, '%Y-%m-%dT%H:%M:%S.%g%z') AS processed_at
FROM ledger
