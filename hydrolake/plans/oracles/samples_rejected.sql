-- Every sample failing a rule, copies kept, with the failed rule names in rule order.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END AS temp
  FROM water_samples),
r AS (
  SELECT *, list_filter([
      CASE WHEN (waterbody_type NOT IN (' THROCKMORTON', ' FE')) IS NOT TRUE THEN 'waterbody_type' END,
      CASE WHEN regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') IS NOT TRUE THEN 'date' END,
      CASE WHEN (temp BETWEEN -10 AND 60) IS NOT TRUE THEN 'temperature' END,
      CASE WHEN (ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')) IS NOT TRUE THEN 'ccme_wqi' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM t)
SELECT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l,
  dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l,
  ccme_values, ccme_wqi, reject_reasons
FROM r WHERE len(reject_reasons) > 0
