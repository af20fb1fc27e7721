-- Raw samples with the nine measures read as float; only plain decimal text counts, 'NaN' gives NaN.
SELECT country, area, waterbody_type, sample_date,
  CASE WHEN regexp_full_match(trim(ammonia_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ammonia_mg_l) AS FLOAT) WHEN trim(ammonia_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS ammonia_mg_l,
  CASE WHEN regexp_full_match(trim(biochemical_oxygen_demand_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(biochemical_oxygen_demand_mg_l) AS FLOAT) WHEN trim(biochemical_oxygen_demand_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS biochemical_oxygen_demand_mg_l,
  CASE WHEN regexp_full_match(trim(dissolved_oxygen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dissolved_oxygen_mg_l) AS FLOAT) WHEN trim(dissolved_oxygen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS dissolved_oxygen_mg_l,
  CASE WHEN regexp_full_match(trim(orthophosphate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(orthophosphate_mg_l) AS FLOAT) WHEN trim(orthophosphate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS orthophosphate_mg_l,
  CASE WHEN regexp_full_match(trim(ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ph_ph_units) AS FLOAT) WHEN trim(ph_ph_units) = 'NaN' THEN 'NaN'::FLOAT END AS ph_ph_units,
  CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(temperature_cel) AS FLOAT) WHEN trim(temperature_cel) = 'NaN' THEN 'NaN'::FLOAT END AS temperature_cel,
  CASE WHEN regexp_full_match(trim(nitrogen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrogen_mg_l) AS FLOAT) WHEN trim(nitrogen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS nitrogen_mg_l,
  CASE WHEN regexp_full_match(trim(nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrate_mg_l) AS FLOAT) WHEN trim(nitrate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS nitrate_mg_l,
  CASE WHEN regexp_full_match(trim(ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ccme_values) AS FLOAT) WHEN trim(ccme_values) = 'NaN' THEN 'NaN'::FLOAT END AS ccme_values,
  ccme_wqi
FROM water_samples
