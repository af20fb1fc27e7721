-- Files and bytes of the newest snapshot's CSV files, raw rows, distinct column names and site labels.
SELECT
  (SELECT count(*) FROM (SELECT DISTINCT file_key, size_bytes FROM landing_listing
     WHERE listing_id = (SELECT max(listing_id) FROM landing_listing) AND ends_with(file_key, '.csv'))) AS csv_files,
  (SELECT coalesce(sum(size_bytes), 0) FROM (SELECT DISTINCT file_key, size_bytes FROM landing_listing
     WHERE listing_id = (SELECT max(listing_id) FROM landing_listing) AND ends_with(file_key, '.csv')))::BIGINT AS csv_bytes,
  (SELECT count(*) FROM water_observations) + (SELECT count(*) FROM water_samples) AS rows,
  (SELECT count(DISTINCT column_name) FROM (
     SELECT column_name FROM (DESCRIBE water_samples) UNION ALL SELECT column_name FROM (DESCRIBE water_observations))
   WHERE column_name <> 'source_file') AS distinct_columns,
  (SELECT count(DISTINCT area) FROM water_samples) AS distinct_areas
