-- Every observation failing a rule, copies kept, with the failed rule names in rule order.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(trim(result), '<', ''), '>', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(replace(replace(trim(result), '<', ''), '>', '') AS FLOAT) END AS result_clean
  FROM water_observations),
r AS (
  SELECT *, list_filter([
      CASE WHEN starts_with(id, 'http') IS NOT TRUE THEN 'id_http' END,
      CASE WHEN (regexp_full_match(trim(sampling_point_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND regexp_full_match(trim(sampling_point_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) IS NOT TRUE
           THEN 'coordinates' END,
      CASE WHEN (NOT (determinand_notation = '0061' AND (result_clean < 0 OR result_clean > 14))) IS NOT TRUE THEN 'ph_range' END,
      CASE WHEN (NOT (determinand_notation = '0076' AND (result_clean < -10 OR result_clean > 50))) IS NOT TRUE THEN 'temperature_range' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM c)
SELECT id, sampling_point_notation, sampling_point_pref_label, sampling_point_longitude, sampling_point_latitude,
  sampling_point_region, sampling_point_area, sampling_point_sub_area, sampling_point_status, sampling_point_type,
  phenomenon_time, sampling_purpose, sample_material_type, determinand_notation, determinand_pref_label,
  result, unit, result_clean, reject_reasons
FROM r WHERE len(reject_reasons) > 0
