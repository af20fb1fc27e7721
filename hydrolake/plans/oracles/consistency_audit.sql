-- Violations of thirteen plausibility checks on raw samples; NULL and non-numbers never count.
WITH n AS (
  SELECT country, area, sample_date, ccme_wqi,
    CASE WHEN regexp_full_match(trim(ammonia_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ammonia_mg_l) AS DOUBLE) END AS am,
    CASE WHEN regexp_full_match(trim(biochemical_oxygen_demand_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(biochemical_oxygen_demand_mg_l) AS DOUBLE) END AS bod,
    CASE WHEN regexp_full_match(trim(dissolved_oxygen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dissolved_oxygen_mg_l) AS DOUBLE) END AS dox,
    CASE WHEN regexp_full_match(trim(orthophosphate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(orthophosphate_mg_l) AS DOUBLE) END AS op,
    CASE WHEN regexp_full_match(trim(ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ph_ph_units) AS DOUBLE) END AS ph,
    CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(temperature_cel) AS DOUBLE) END AS temp,
    CASE WHEN regexp_full_match(trim(nitrogen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrogen_mg_l) AS DOUBLE) END AS nitro,
    CASE WHEN regexp_full_match(trim(nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrate_mg_l) AS DOUBLE) END AS nitra,
    CASE WHEN regexp_full_match(trim(ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ccme_values) AS DOUBLE) END AS cv
  FROM water_samples)
SELECT column_name, violations FROM (
  SELECT 'country' AS column_name, count(*) FILTER (WHERE country <> 'England') AS violations FROM n
  UNION ALL SELECT 'area', count(*) FILTER (WHERE length(area) < 2) FROM n
  UNION ALL SELECT 'sample_date', count(*) FILTER (WHERE NOT regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')) FROM n
  UNION ALL SELECT 'ammonia_mg_l', count(*) FILTER (WHERE am < 0 OR am > 5000) FROM n
  UNION ALL SELECT 'biochemical_oxygen_demand_mg_l', count(*) FILTER (WHERE bod < 0 OR bod > 5000) FROM n
  UNION ALL SELECT 'dissolved_oxygen_mg_l', count(*) FILTER (WHERE dox < 0 OR dox > 200) FROM n
  UNION ALL SELECT 'orthophosphate_mg_l', count(*) FILTER (WHERE op < 0) FROM n
  UNION ALL SELECT 'ph_ph_units', count(*) FILTER (WHERE ph < 0 OR ph > 14) FROM n
  UNION ALL SELECT 'temperature_cel', count(*) FILTER (WHERE temp < -10 OR temp > 60) FROM n
  UNION ALL SELECT 'nitrogen_mg_l', count(*) FILTER (WHERE nitro < 0) FROM n
  UNION ALL SELECT 'nitrate_mg_l', count(*) FILTER (WHERE nitra < 0) FROM n
  UNION ALL SELECT 'ccme_values', count(*) FILTER (WHERE cv < 0 OR cv > 100) FROM n
  UNION ALL SELECT 'ccme_wqi', count(*) FILTER (WHERE ccme_wqi NOT IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')) FROM n)
