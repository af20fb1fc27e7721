-- Files of snapshot 2 not yet landed at their listed size.
WITH led AS (
  SELECT file_key, size_bytes FROM (SELECT DISTINCT * FROM ingest_ledger)
  QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY landed_at DESC, run_id DESC, size_bytes DESC) = 1),
snap AS (
  SELECT DISTINCT file_key, size_bytes FROM landing_listing
  WHERE listing_id = 2 AND split_part(file_key, '/', -1) <> '.gitkeep')
SELECT s.file_key, s.size_bytes, CASE WHEN l.file_key IS NULL THEN 'new' ELSE 'changed' END AS action
FROM snap s LEFT JOIN led l ON s.file_key = l.file_key
WHERE l.file_key IS NULL OR l.size_bytes <> s.size_bytes
