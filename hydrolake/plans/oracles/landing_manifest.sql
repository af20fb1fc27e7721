-- Files of the newest snapshot under 'station/', as relative keys with sizes; '.gitkeep' skipped.
SELECT DISTINCT substr(file_key, 9) AS key, size_bytes
FROM landing_listing
WHERE listing_id = (SELECT max(listing_id) FROM landing_listing)
  AND starts_with(file_key, 'station/')
  AND split_part(file_key, '/', -1) <> '.gitkeep'
