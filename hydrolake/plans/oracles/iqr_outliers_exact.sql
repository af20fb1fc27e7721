-- Interquartile fences (data-value quartiles) and counts strictly outside, per measure.
WITH v AS (SELECT * FROM (SELECT 'ammonia_mg_l' AS column_name, CASE WHEN regexp_full_match(trim(ammonia_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ammonia_mg_l) AS FLOAT) WHEN trim(ammonia_mg_l) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'biochemical_oxygen_demand_mg_l' AS column_name, CASE WHEN regexp_full_match(trim(biochemical_oxygen_demand_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(biochemical_oxygen_demand_mg_l) AS FLOAT) WHEN trim(biochemical_oxygen_demand_mg_l) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'dissolved_oxygen_mg_l' AS column_name, CASE WHEN regexp_full_match(trim(dissolved_oxygen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dissolved_oxygen_mg_l) AS FLOAT) WHEN trim(dissolved_oxygen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'orthophosphate_mg_l' AS column_name, CASE WHEN regexp_full_match(trim(orthophosphate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(orthophosphate_mg_l) AS FLOAT) WHEN trim(orthophosphate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'ph_ph_units' AS column_name, CASE WHEN regexp_full_match(trim(ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ph_ph_units) AS FLOAT) WHEN trim(ph_ph_units) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'temperature_cel' AS column_name, CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(temperature_cel) AS FLOAT) WHEN trim(temperature_cel) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'nitrogen_mg_l' AS column_name, CASE WHEN regexp_full_match(trim(nitrogen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrogen_mg_l) AS FLOAT) WHEN trim(nitrogen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'nitrate_mg_l' AS column_name, CASE WHEN regexp_full_match(trim(nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrate_mg_l) AS FLOAT) WHEN trim(nitrate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples UNION ALL SELECT 'ccme_values' AS column_name, CASE WHEN regexp_full_match(trim(ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ccme_values) AS FLOAT) WHEN trim(ccme_values) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS value FROM water_samples) WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT column_name, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, f.q1, f.q3, f.lower, f.upper, count(*) FILTER (WHERE v.value < f.lower OR v.value > f.upper) AS outliers
FROM f JOIN v ON f.column_name = v.column_name GROUP BY f.column_name, f.q1, f.q3, f.lower, f.upper
