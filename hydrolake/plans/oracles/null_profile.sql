-- NULLs in every column of the raw and valid tables.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(trim(result), '<', ''), '>', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(replace(replace(trim(result), '<', ''), '>', '') AS FLOAT) END AS result_clean
  FROM water_observations),
v AS (
  SELECT * FROM c
  WHERE starts_with(id, 'http')
    AND regexp_full_match(trim(sampling_point_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(sampling_point_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND NOT (determinand_notation = '0061' AND (result_clean < 0 OR result_clean > 14))
    AND NOT (determinand_notation = '0076' AND (result_clean < -10 OR result_clean > 50))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    sampling_point_notation ASC NULLS LAST, sampling_point_pref_label ASC NULLS LAST,
    sampling_point_longitude ASC NULLS LAST, sampling_point_latitude ASC NULLS LAST,
    sampling_point_region ASC NULLS LAST, sampling_point_area ASC NULLS LAST,
    sampling_point_sub_area ASC NULLS LAST, sampling_point_status ASC NULLS LAST,
    sampling_point_type ASC NULLS LAST, phenomenon_time ASC NULLS LAST, sampling_purpose ASC NULLS LAST,
    sample_material_type ASC NULLS LAST, determinand_notation ASC NULLS LAST,
    determinand_pref_label ASC NULLS LAST, result ASC NULLS LAST, unit ASC NULLS LAST) = 1),
sv AS (
  SELECT DISTINCT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l, dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l, ccme_values, ccme_wqi
  FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor'))
SELECT 'water_samples' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'area' AS column_name, count(*) FILTER (WHERE area IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'waterbody_type' AS column_name, count(*) FILTER (WHERE waterbody_type IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'sample_date' AS column_name, count(*) FILTER (WHERE sample_date IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ammonia_mg_l' AS column_name, count(*) FILTER (WHERE ammonia_mg_l IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'biochemical_oxygen_demand_mg_l' AS column_name, count(*) FILTER (WHERE biochemical_oxygen_demand_mg_l IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'dissolved_oxygen_mg_l' AS column_name, count(*) FILTER (WHERE dissolved_oxygen_mg_l IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'orthophosphate_mg_l' AS column_name, count(*) FILTER (WHERE orthophosphate_mg_l IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ph_ph_units' AS column_name, count(*) FILTER (WHERE ph_ph_units IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'temperature_cel' AS column_name, count(*) FILTER (WHERE temperature_cel IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'nitrogen_mg_l' AS column_name, count(*) FILTER (WHERE nitrogen_mg_l IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'nitrate_mg_l' AS column_name, count(*) FILTER (WHERE nitrate_mg_l IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ccme_values' AS column_name, count(*) FILTER (WHERE ccme_values IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ccme_wqi' AS column_name, count(*) FILTER (WHERE ccme_wqi IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls FROM water_samples
UNION ALL SELECT 'water_observations' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_notation' AS column_name, count(*) FILTER (WHERE sampling_point_notation IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_pref_label' AS column_name, count(*) FILTER (WHERE sampling_point_pref_label IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_longitude' AS column_name, count(*) FILTER (WHERE sampling_point_longitude IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_latitude' AS column_name, count(*) FILTER (WHERE sampling_point_latitude IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_region' AS column_name, count(*) FILTER (WHERE sampling_point_region IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_area' AS column_name, count(*) FILTER (WHERE sampling_point_area IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_sub_area' AS column_name, count(*) FILTER (WHERE sampling_point_sub_area IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_status' AS column_name, count(*) FILTER (WHERE sampling_point_status IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_point_type' AS column_name, count(*) FILTER (WHERE sampling_point_type IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'phenomenon_time' AS column_name, count(*) FILTER (WHERE phenomenon_time IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sampling_purpose' AS column_name, count(*) FILTER (WHERE sampling_purpose IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'sample_material_type' AS column_name, count(*) FILTER (WHERE sample_material_type IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'determinand_notation' AS column_name, count(*) FILTER (WHERE determinand_notation IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'determinand_pref_label' AS column_name, count(*) FILTER (WHERE determinand_pref_label IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'result' AS column_name, count(*) FILTER (WHERE result IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'unit' AS column_name, count(*) FILTER (WHERE unit IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'water_observations' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls FROM water_observations
UNION ALL SELECT 'samples_valid' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'area' AS column_name, count(*) FILTER (WHERE area IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'waterbody_type' AS column_name, count(*) FILTER (WHERE waterbody_type IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'sample_date' AS column_name, count(*) FILTER (WHERE sample_date IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'ammonia_mg_l' AS column_name, count(*) FILTER (WHERE ammonia_mg_l IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'biochemical_oxygen_demand_mg_l' AS column_name, count(*) FILTER (WHERE biochemical_oxygen_demand_mg_l IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'dissolved_oxygen_mg_l' AS column_name, count(*) FILTER (WHERE dissolved_oxygen_mg_l IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'orthophosphate_mg_l' AS column_name, count(*) FILTER (WHERE orthophosphate_mg_l IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'ph_ph_units' AS column_name, count(*) FILTER (WHERE ph_ph_units IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'temperature_cel' AS column_name, count(*) FILTER (WHERE temperature_cel IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'nitrogen_mg_l' AS column_name, count(*) FILTER (WHERE nitrogen_mg_l IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'nitrate_mg_l' AS column_name, count(*) FILTER (WHERE nitrate_mg_l IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'ccme_values' AS column_name, count(*) FILTER (WHERE ccme_values IS NULL) AS nulls FROM sv
UNION ALL SELECT 'samples_valid' AS table_name, 'ccme_wqi' AS column_name, count(*) FILTER (WHERE ccme_wqi IS NULL) AS nulls FROM sv
UNION ALL SELECT 'observations_valid' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_notation' AS column_name, count(*) FILTER (WHERE sampling_point_notation IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_pref_label' AS column_name, count(*) FILTER (WHERE sampling_point_pref_label IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_longitude' AS column_name, count(*) FILTER (WHERE sampling_point_longitude IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_latitude' AS column_name, count(*) FILTER (WHERE sampling_point_latitude IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_region' AS column_name, count(*) FILTER (WHERE sampling_point_region IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_area' AS column_name, count(*) FILTER (WHERE sampling_point_area IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_sub_area' AS column_name, count(*) FILTER (WHERE sampling_point_sub_area IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_status' AS column_name, count(*) FILTER (WHERE sampling_point_status IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_point_type' AS column_name, count(*) FILTER (WHERE sampling_point_type IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'phenomenon_time' AS column_name, count(*) FILTER (WHERE phenomenon_time IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sampling_purpose' AS column_name, count(*) FILTER (WHERE sampling_purpose IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'sample_material_type' AS column_name, count(*) FILTER (WHERE sample_material_type IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'determinand_notation' AS column_name, count(*) FILTER (WHERE determinand_notation IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'determinand_pref_label' AS column_name, count(*) FILTER (WHERE determinand_pref_label IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'result' AS column_name, count(*) FILTER (WHERE result IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'unit' AS column_name, count(*) FILTER (WHERE unit IS NULL) AS nulls FROM v
UNION ALL SELECT 'observations_valid' AS table_name, 'result_clean' AS column_name, count(*) FILTER (WHERE result_clean IS NULL) AS nulls FROM v
