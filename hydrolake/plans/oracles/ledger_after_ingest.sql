-- The ledger merged to one current entry per key after landing the newest snapshot.
WITH led AS (
  SELECT file_key, size_bytes FROM (SELECT DISTINCT * FROM ingest_ledger)
  QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY landed_at DESC, run_id DESC, size_bytes DESC) = 1),
snap AS (
  SELECT DISTINCT file_key, size_bytes FROM landing_listing
  WHERE listing_id = (SELECT max(listing_id) FROM landing_listing)
    AND split_part(file_key, '/', -1) <> '.gitkeep'),
landed AS (
  SELECT s.file_key, s.size_bytes FROM snap s LEFT JOIN led l ON s.file_key = l.file_key
  WHERE l.file_key IS NULL OR l.size_bytes <> s.size_bytes)
SELECT coalesce(n.file_key, l.file_key) AS file_key, coalesce(n.size_bytes, l.size_bytes) AS size_bytes,
  n.file_key IS NOT NULL AS landed_this_run
FROM led l FULL OUTER JOIN landed n ON l.file_key = n.file_key
