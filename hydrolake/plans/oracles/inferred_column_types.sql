-- The type a type-inferring scan would give each raw column, and values whose leading zeros it would drop.
SELECT 'water_samples' AS table_name, 'country' AS column_name,
  CASE WHEN count(*) FILTER (WHERE country IS NOT NULL AND country <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE country IS NOT NULL AND country <> '' AND NOT (regexp_full_match(country, '-?[0-9]+') AND TRY_CAST(country AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE country IS NOT NULL AND country <> '' AND NOT regexp_full_match(country, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(country, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'area' AS column_name,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND area <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE area IS NOT NULL AND area <> '' AND NOT (regexp_full_match(area, '-?[0-9]+') AND TRY_CAST(area AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE area IS NOT NULL AND area <> '' AND NOT regexp_full_match(area, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(area, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'waterbody_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE waterbody_type IS NOT NULL AND waterbody_type <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE waterbody_type IS NOT NULL AND waterbody_type <> '' AND NOT (regexp_full_match(waterbody_type, '-?[0-9]+') AND TRY_CAST(waterbody_type AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE waterbody_type IS NOT NULL AND waterbody_type <> '' AND NOT regexp_full_match(waterbody_type, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(waterbody_type, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'sample_date' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sample_date IS NOT NULL AND sample_date <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sample_date IS NOT NULL AND sample_date <> '' AND NOT (regexp_full_match(sample_date, '-?[0-9]+') AND TRY_CAST(sample_date AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sample_date IS NOT NULL AND sample_date <> '' AND NOT regexp_full_match(sample_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sample_date, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'ammonia_mg_l' AS column_name,
  CASE WHEN count(*) FILTER (WHERE ammonia_mg_l IS NOT NULL AND ammonia_mg_l <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE ammonia_mg_l IS NOT NULL AND ammonia_mg_l <> '' AND NOT (regexp_full_match(ammonia_mg_l, '-?[0-9]+') AND TRY_CAST(ammonia_mg_l AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE ammonia_mg_l IS NOT NULL AND ammonia_mg_l <> '' AND NOT regexp_full_match(ammonia_mg_l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(ammonia_mg_l, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'biochemical_oxygen_demand_mg_l' AS column_name,
  CASE WHEN count(*) FILTER (WHERE biochemical_oxygen_demand_mg_l IS NOT NULL AND biochemical_oxygen_demand_mg_l <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE biochemical_oxygen_demand_mg_l IS NOT NULL AND biochemical_oxygen_demand_mg_l <> '' AND NOT (regexp_full_match(biochemical_oxygen_demand_mg_l, '-?[0-9]+') AND TRY_CAST(biochemical_oxygen_demand_mg_l AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE biochemical_oxygen_demand_mg_l IS NOT NULL AND biochemical_oxygen_demand_mg_l <> '' AND NOT regexp_full_match(biochemical_oxygen_demand_mg_l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(biochemical_oxygen_demand_mg_l, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'dissolved_oxygen_mg_l' AS column_name,
  CASE WHEN count(*) FILTER (WHERE dissolved_oxygen_mg_l IS NOT NULL AND dissolved_oxygen_mg_l <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE dissolved_oxygen_mg_l IS NOT NULL AND dissolved_oxygen_mg_l <> '' AND NOT (regexp_full_match(dissolved_oxygen_mg_l, '-?[0-9]+') AND TRY_CAST(dissolved_oxygen_mg_l AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE dissolved_oxygen_mg_l IS NOT NULL AND dissolved_oxygen_mg_l <> '' AND NOT regexp_full_match(dissolved_oxygen_mg_l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(dissolved_oxygen_mg_l, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'orthophosphate_mg_l' AS column_name,
  CASE WHEN count(*) FILTER (WHERE orthophosphate_mg_l IS NOT NULL AND orthophosphate_mg_l <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE orthophosphate_mg_l IS NOT NULL AND orthophosphate_mg_l <> '' AND NOT (regexp_full_match(orthophosphate_mg_l, '-?[0-9]+') AND TRY_CAST(orthophosphate_mg_l AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE orthophosphate_mg_l IS NOT NULL AND orthophosphate_mg_l <> '' AND NOT regexp_full_match(orthophosphate_mg_l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(orthophosphate_mg_l, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'ph_ph_units' AS column_name,
  CASE WHEN count(*) FILTER (WHERE ph_ph_units IS NOT NULL AND ph_ph_units <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE ph_ph_units IS NOT NULL AND ph_ph_units <> '' AND NOT (regexp_full_match(ph_ph_units, '-?[0-9]+') AND TRY_CAST(ph_ph_units AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE ph_ph_units IS NOT NULL AND ph_ph_units <> '' AND NOT regexp_full_match(ph_ph_units, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(ph_ph_units, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'temperature_cel' AS column_name,
  CASE WHEN count(*) FILTER (WHERE temperature_cel IS NOT NULL AND temperature_cel <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE temperature_cel IS NOT NULL AND temperature_cel <> '' AND NOT (regexp_full_match(temperature_cel, '-?[0-9]+') AND TRY_CAST(temperature_cel AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE temperature_cel IS NOT NULL AND temperature_cel <> '' AND NOT regexp_full_match(temperature_cel, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(temperature_cel, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'nitrogen_mg_l' AS column_name,
  CASE WHEN count(*) FILTER (WHERE nitrogen_mg_l IS NOT NULL AND nitrogen_mg_l <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE nitrogen_mg_l IS NOT NULL AND nitrogen_mg_l <> '' AND NOT (regexp_full_match(nitrogen_mg_l, '-?[0-9]+') AND TRY_CAST(nitrogen_mg_l AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE nitrogen_mg_l IS NOT NULL AND nitrogen_mg_l <> '' AND NOT regexp_full_match(nitrogen_mg_l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(nitrogen_mg_l, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'nitrate_mg_l' AS column_name,
  CASE WHEN count(*) FILTER (WHERE nitrate_mg_l IS NOT NULL AND nitrate_mg_l <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE nitrate_mg_l IS NOT NULL AND nitrate_mg_l <> '' AND NOT (regexp_full_match(nitrate_mg_l, '-?[0-9]+') AND TRY_CAST(nitrate_mg_l AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE nitrate_mg_l IS NOT NULL AND nitrate_mg_l <> '' AND NOT regexp_full_match(nitrate_mg_l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(nitrate_mg_l, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'ccme_values' AS column_name,
  CASE WHEN count(*) FILTER (WHERE ccme_values IS NOT NULL AND ccme_values <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE ccme_values IS NOT NULL AND ccme_values <> '' AND NOT (regexp_full_match(ccme_values, '-?[0-9]+') AND TRY_CAST(ccme_values AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE ccme_values IS NOT NULL AND ccme_values <> '' AND NOT regexp_full_match(ccme_values, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(ccme_values, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'ccme_wqi' AS column_name,
  CASE WHEN count(*) FILTER (WHERE ccme_wqi IS NOT NULL AND ccme_wqi <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE ccme_wqi IS NOT NULL AND ccme_wqi <> '' AND NOT (regexp_full_match(ccme_wqi, '-?[0-9]+') AND TRY_CAST(ccme_wqi AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE ccme_wqi IS NOT NULL AND ccme_wqi <> '' AND NOT regexp_full_match(ccme_wqi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(ccme_wqi, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_samples' AS table_name, 'source_file' AS column_name,
  CASE WHEN count(*) FILTER (WHERE source_file IS NOT NULL AND source_file <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE source_file IS NOT NULL AND source_file <> '' AND NOT (regexp_full_match(source_file, '-?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE source_file IS NOT NULL AND source_file <> '' AND NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(source_file, '0[0-9]+')) AS leading_zero_values
FROM water_samples
UNION ALL
SELECT 'water_observations' AS table_name, 'id' AS column_name,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND id <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE id IS NOT NULL AND id <> '' AND NOT (regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE id IS NOT NULL AND id <> '' AND NOT regexp_full_match(id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(id, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_notation' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_notation IS NOT NULL AND sampling_point_notation <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_notation IS NOT NULL AND sampling_point_notation <> '' AND NOT (regexp_full_match(sampling_point_notation, '-?[0-9]+') AND TRY_CAST(sampling_point_notation AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_notation IS NOT NULL AND sampling_point_notation <> '' AND NOT regexp_full_match(sampling_point_notation, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_notation, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_pref_label' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_pref_label IS NOT NULL AND sampling_point_pref_label <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_pref_label IS NOT NULL AND sampling_point_pref_label <> '' AND NOT (regexp_full_match(sampling_point_pref_label, '-?[0-9]+') AND TRY_CAST(sampling_point_pref_label AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_pref_label IS NOT NULL AND sampling_point_pref_label <> '' AND NOT regexp_full_match(sampling_point_pref_label, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_pref_label, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_longitude' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_longitude IS NOT NULL AND sampling_point_longitude <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_longitude IS NOT NULL AND sampling_point_longitude <> '' AND NOT (regexp_full_match(sampling_point_longitude, '-?[0-9]+') AND TRY_CAST(sampling_point_longitude AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_longitude IS NOT NULL AND sampling_point_longitude <> '' AND NOT regexp_full_match(sampling_point_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_longitude, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_latitude' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_latitude IS NOT NULL AND sampling_point_latitude <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_latitude IS NOT NULL AND sampling_point_latitude <> '' AND NOT (regexp_full_match(sampling_point_latitude, '-?[0-9]+') AND TRY_CAST(sampling_point_latitude AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_latitude IS NOT NULL AND sampling_point_latitude <> '' AND NOT regexp_full_match(sampling_point_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_latitude, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_region' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_region IS NOT NULL AND sampling_point_region <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_region IS NOT NULL AND sampling_point_region <> '' AND NOT (regexp_full_match(sampling_point_region, '-?[0-9]+') AND TRY_CAST(sampling_point_region AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_region IS NOT NULL AND sampling_point_region <> '' AND NOT regexp_full_match(sampling_point_region, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_region, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_area' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_area IS NOT NULL AND sampling_point_area <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_area IS NOT NULL AND sampling_point_area <> '' AND NOT (regexp_full_match(sampling_point_area, '-?[0-9]+') AND TRY_CAST(sampling_point_area AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_area IS NOT NULL AND sampling_point_area <> '' AND NOT regexp_full_match(sampling_point_area, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_area, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_sub_area' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_sub_area IS NOT NULL AND sampling_point_sub_area <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_sub_area IS NOT NULL AND sampling_point_sub_area <> '' AND NOT (regexp_full_match(sampling_point_sub_area, '-?[0-9]+') AND TRY_CAST(sampling_point_sub_area AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_sub_area IS NOT NULL AND sampling_point_sub_area <> '' AND NOT regexp_full_match(sampling_point_sub_area, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_sub_area, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_status' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_status IS NOT NULL AND sampling_point_status <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_status IS NOT NULL AND sampling_point_status <> '' AND NOT (regexp_full_match(sampling_point_status, '-?[0-9]+') AND TRY_CAST(sampling_point_status AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_status IS NOT NULL AND sampling_point_status <> '' AND NOT regexp_full_match(sampling_point_status, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_status, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_point_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_point_type IS NOT NULL AND sampling_point_type <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_point_type IS NOT NULL AND sampling_point_type <> '' AND NOT (regexp_full_match(sampling_point_type, '-?[0-9]+') AND TRY_CAST(sampling_point_type AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_point_type IS NOT NULL AND sampling_point_type <> '' AND NOT regexp_full_match(sampling_point_type, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_point_type, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'phenomenon_time' AS column_name,
  CASE WHEN count(*) FILTER (WHERE phenomenon_time IS NOT NULL AND phenomenon_time <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE phenomenon_time IS NOT NULL AND phenomenon_time <> '' AND NOT (regexp_full_match(phenomenon_time, '-?[0-9]+') AND TRY_CAST(phenomenon_time AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE phenomenon_time IS NOT NULL AND phenomenon_time <> '' AND NOT regexp_full_match(phenomenon_time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(phenomenon_time, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sampling_purpose' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sampling_purpose IS NOT NULL AND sampling_purpose <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sampling_purpose IS NOT NULL AND sampling_purpose <> '' AND NOT (regexp_full_match(sampling_purpose, '-?[0-9]+') AND TRY_CAST(sampling_purpose AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sampling_purpose IS NOT NULL AND sampling_purpose <> '' AND NOT regexp_full_match(sampling_purpose, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sampling_purpose, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'sample_material_type' AS column_name,
  CASE WHEN count(*) FILTER (WHERE sample_material_type IS NOT NULL AND sample_material_type <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE sample_material_type IS NOT NULL AND sample_material_type <> '' AND NOT (regexp_full_match(sample_material_type, '-?[0-9]+') AND TRY_CAST(sample_material_type AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE sample_material_type IS NOT NULL AND sample_material_type <> '' AND NOT regexp_full_match(sample_material_type, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(sample_material_type, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'determinand_notation' AS column_name,
  CASE WHEN count(*) FILTER (WHERE determinand_notation IS NOT NULL AND determinand_notation <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE determinand_notation IS NOT NULL AND determinand_notation <> '' AND NOT (regexp_full_match(determinand_notation, '-?[0-9]+') AND TRY_CAST(determinand_notation AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE determinand_notation IS NOT NULL AND determinand_notation <> '' AND NOT regexp_full_match(determinand_notation, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(determinand_notation, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'determinand_pref_label' AS column_name,
  CASE WHEN count(*) FILTER (WHERE determinand_pref_label IS NOT NULL AND determinand_pref_label <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE determinand_pref_label IS NOT NULL AND determinand_pref_label <> '' AND NOT (regexp_full_match(determinand_pref_label, '-?[0-9]+') AND TRY_CAST(determinand_pref_label AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE determinand_pref_label IS NOT NULL AND determinand_pref_label <> '' AND NOT regexp_full_match(determinand_pref_label, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(determinand_pref_label, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'result' AS column_name,
  CASE WHEN count(*) FILTER (WHERE result IS NOT NULL AND result <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE result IS NOT NULL AND result <> '' AND NOT (regexp_full_match(result, '-?[0-9]+') AND TRY_CAST(result AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE result IS NOT NULL AND result <> '' AND NOT regexp_full_match(result, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(result, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'unit' AS column_name,
  CASE WHEN count(*) FILTER (WHERE unit IS NOT NULL AND unit <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE unit IS NOT NULL AND unit <> '' AND NOT (regexp_full_match(unit, '-?[0-9]+') AND TRY_CAST(unit AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE unit IS NOT NULL AND unit <> '' AND NOT regexp_full_match(unit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(unit, '0[0-9]+')) AS leading_zero_values
FROM water_observations
UNION ALL
SELECT 'water_observations' AS table_name, 'source_file' AS column_name,
  CASE WHEN count(*) FILTER (WHERE source_file IS NOT NULL AND source_file <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE source_file IS NOT NULL AND source_file <> '' AND NOT (regexp_full_match(source_file, '-?[0-9]+') AND TRY_CAST(source_file AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE source_file IS NOT NULL AND source_file <> '' AND NOT regexp_full_match(source_file, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE regexp_full_match(source_file, '0[0-9]+')) AS leading_zero_values
FROM water_observations
