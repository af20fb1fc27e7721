-- Missing-looking values per column of the raw samples and the typed samples.
SELECT 'water_samples' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL OR trim(country) = '' OR lower(country) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'area' AS column_name, count(*) FILTER (WHERE area IS NULL OR trim(area) = '' OR lower(area) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'waterbody_type' AS column_name, count(*) FILTER (WHERE waterbody_type IS NULL OR trim(waterbody_type) = '' OR lower(waterbody_type) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'sample_date' AS column_name, count(*) FILTER (WHERE sample_date IS NULL OR trim(sample_date) = '' OR lower(sample_date) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ammonia_mg_l' AS column_name, count(*) FILTER (WHERE ammonia_mg_l IS NULL OR trim(ammonia_mg_l) = '' OR lower(ammonia_mg_l) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'biochemical_oxygen_demand_mg_l' AS column_name, count(*) FILTER (WHERE biochemical_oxygen_demand_mg_l IS NULL OR trim(biochemical_oxygen_demand_mg_l) = '' OR lower(biochemical_oxygen_demand_mg_l) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'dissolved_oxygen_mg_l' AS column_name, count(*) FILTER (WHERE dissolved_oxygen_mg_l IS NULL OR trim(dissolved_oxygen_mg_l) = '' OR lower(dissolved_oxygen_mg_l) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'orthophosphate_mg_l' AS column_name, count(*) FILTER (WHERE orthophosphate_mg_l IS NULL OR trim(orthophosphate_mg_l) = '' OR lower(orthophosphate_mg_l) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ph_ph_units' AS column_name, count(*) FILTER (WHERE ph_ph_units IS NULL OR trim(ph_ph_units) = '' OR lower(ph_ph_units) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'temperature_cel' AS column_name, count(*) FILTER (WHERE temperature_cel IS NULL OR trim(temperature_cel) = '' OR lower(temperature_cel) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'nitrogen_mg_l' AS column_name, count(*) FILTER (WHERE nitrogen_mg_l IS NULL OR trim(nitrogen_mg_l) = '' OR lower(nitrogen_mg_l) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'nitrate_mg_l' AS column_name, count(*) FILTER (WHERE nitrate_mg_l IS NULL OR trim(nitrate_mg_l) = '' OR lower(nitrate_mg_l) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ccme_values' AS column_name, count(*) FILTER (WHERE ccme_values IS NULL OR trim(ccme_values) = '' OR lower(ccme_values) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'water_samples' AS table_name, 'ccme_wqi' AS column_name, count(*) FILTER (WHERE ccme_wqi IS NULL OR trim(ccme_wqi) = '' OR lower(ccme_wqi) = 'null') AS missing FROM water_samples
UNION ALL SELECT 'samples_typed', 'country', count(*) FILTER (WHERE country IS NULL OR trim(country) = '' OR lower(country) = 'null') FROM water_samples
UNION ALL SELECT 'samples_typed', 'area', count(*) FILTER (WHERE area IS NULL OR trim(area) = '' OR lower(area) = 'null') FROM water_samples
UNION ALL SELECT 'samples_typed', 'waterbody_type', count(*) FILTER (WHERE waterbody_type IS NULL OR trim(waterbody_type) = '' OR lower(waterbody_type) = 'null') FROM water_samples
UNION ALL SELECT 'samples_typed', 'sample_date', count(*) FILTER (WHERE sample_date IS NULL OR trim(sample_date) = '' OR lower(sample_date) = 'null') FROM water_samples
UNION ALL SELECT 'samples_typed', 'ammonia_mg_l', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(ammonia_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ammonia_mg_l) AS FLOAT) WHEN trim(ammonia_mg_l) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(ammonia_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ammonia_mg_l) AS FLOAT) WHEN trim(ammonia_mg_l) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'biochemical_oxygen_demand_mg_l', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(biochemical_oxygen_demand_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(biochemical_oxygen_demand_mg_l) AS FLOAT) WHEN trim(biochemical_oxygen_demand_mg_l) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(biochemical_oxygen_demand_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(biochemical_oxygen_demand_mg_l) AS FLOAT) WHEN trim(biochemical_oxygen_demand_mg_l) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'dissolved_oxygen_mg_l', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(dissolved_oxygen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dissolved_oxygen_mg_l) AS FLOAT) WHEN trim(dissolved_oxygen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(dissolved_oxygen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dissolved_oxygen_mg_l) AS FLOAT) WHEN trim(dissolved_oxygen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'orthophosphate_mg_l', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(orthophosphate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(orthophosphate_mg_l) AS FLOAT) WHEN trim(orthophosphate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(orthophosphate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(orthophosphate_mg_l) AS FLOAT) WHEN trim(orthophosphate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'ph_ph_units', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ph_ph_units) AS FLOAT) WHEN trim(ph_ph_units) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ph_ph_units) AS FLOAT) WHEN trim(ph_ph_units) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'temperature_cel', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(temperature_cel) AS FLOAT) WHEN trim(temperature_cel) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(temperature_cel) AS FLOAT) WHEN trim(temperature_cel) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'nitrogen_mg_l', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(nitrogen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrogen_mg_l) AS FLOAT) WHEN trim(nitrogen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(nitrogen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrogen_mg_l) AS FLOAT) WHEN trim(nitrogen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'nitrate_mg_l', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrate_mg_l) AS FLOAT) WHEN trim(nitrate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrate_mg_l) AS FLOAT) WHEN trim(nitrate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'ccme_values', count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ccme_values) AS FLOAT) WHEN trim(ccme_values) = 'NaN' THEN 'NaN'::FLOAT END IS NULL OR isnan(CASE WHEN regexp_full_match(trim(ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ccme_values) AS FLOAT) WHEN trim(ccme_values) = 'NaN' THEN 'NaN'::FLOAT END)) FROM water_samples
UNION ALL SELECT 'samples_typed', 'ccme_wqi', count(*) FILTER (WHERE ccme_wqi IS NULL OR trim(ccme_wqi) = '' OR lower(ccme_wqi) = 'null') FROM water_samples
