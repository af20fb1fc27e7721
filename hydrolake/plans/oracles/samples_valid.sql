-- Samples passing the four rules (a NULL test fails), exact copies of the 14 raw strings dropped.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END AS temp
  FROM water_samples)
SELECT DISTINCT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l,
  dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l,
  ccme_values, ccme_wqi
FROM t
WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
  AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
  AND temp BETWEEN -10 AND 60
  AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')
