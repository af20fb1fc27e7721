-- Raw observations as stored, lineage kept.
SELECT id, sampling_point_notation, sampling_point_pref_label, sampling_point_longitude, sampling_point_latitude,
  sampling_point_region, sampling_point_area, sampling_point_sub_area, sampling_point_status, sampling_point_type,
  phenomenon_time, sampling_purpose, sample_material_type, determinand_notation, determinand_pref_label,
  result, unit, source_file
FROM water_observations
