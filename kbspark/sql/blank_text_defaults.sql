-- Blank means only characters Python's str.isspace accepts; blank rows get the defaults.
SELECT blob_path, blank,
       CASE WHEN blank THEN 'sistema' END AS classification,
       CASE WHEN blank THEN list_transform(range(768), lambda x: 0.0::FLOAT) END AS embedding
FROM (
  SELECT blob_path,
         NOT regexp_matches(coalesce(try(decode(content)), ''),
           '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AS blank
  FROM text_objects)
