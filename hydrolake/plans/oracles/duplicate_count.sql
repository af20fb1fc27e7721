-- Rows, distinct rows and exact copies per raw table (lineage left out) and per valid table.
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
SELECT 'water_samples' AS table_name, (SELECT count(*) FROM water_samples) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l, dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l, ccme_values, ccme_wqi FROM water_samples)) AS distinct_rows,
  (SELECT count(*) FROM water_samples) - (SELECT count(*) FROM (SELECT DISTINCT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l, dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l, ccme_values, ccme_wqi FROM water_samples)) AS duplicates
UNION ALL
SELECT 'water_observations', (SELECT count(*) FROM water_observations),
  (SELECT count(*) FROM (SELECT DISTINCT id, sampling_point_notation, sampling_point_pref_label, sampling_point_longitude, sampling_point_latitude, sampling_point_region, sampling_point_area, sampling_point_sub_area, sampling_point_status, sampling_point_type, phenomenon_time, sampling_purpose, sample_material_type, determinand_notation, determinand_pref_label, result, unit FROM water_observations)),
  (SELECT count(*) FROM water_observations) - (SELECT count(*) FROM (SELECT DISTINCT id, sampling_point_notation, sampling_point_pref_label, sampling_point_longitude, sampling_point_latitude, sampling_point_region, sampling_point_area, sampling_point_sub_area, sampling_point_status, sampling_point_type, phenomenon_time, sampling_purpose, sample_material_type, determinand_notation, determinand_pref_label, result, unit FROM water_observations))
UNION ALL
SELECT 'samples_valid', (SELECT count(*) FROM sv), (SELECT count(*) FROM (SELECT DISTINCT * FROM sv)),
  (SELECT count(*) FROM sv) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sv))
UNION ALL
SELECT 'observations_valid', (SELECT count(*) FROM v),
  (SELECT count(*) FROM (SELECT DISTINCT id, sampling_point_notation, sampling_point_pref_label, sampling_point_longitude, sampling_point_latitude, sampling_point_region, sampling_point_area, sampling_point_sub_area, sampling_point_status, sampling_point_type, phenomenon_time, sampling_purpose, sample_material_type, determinand_notation, determinand_pref_label, result, unit, result_clean FROM v)),
  (SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT id, sampling_point_notation, sampling_point_pref_label, sampling_point_longitude, sampling_point_latitude, sampling_point_region, sampling_point_area, sampling_point_sub_area, sampling_point_status, sampling_point_type, phenomenon_time, sampling_purpose, sample_material_type, determinand_notation, determinand_pref_label, result, unit, result_clean FROM v))
