-- Stated quality class of each valid sample against the class its index value implies.
WITH sv AS (
  SELECT DISTINCT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l,
    dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l,
    ccme_values, ccme_wqi
  FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')),
d AS (
  SELECT ccme_wqi AS stated_class,
    CASE WHEN regexp_full_match(trim(ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(ccme_values) AS DOUBLE) END AS value
  FROM sv),
c AS (
  SELECT stated_class,
    CASE WHEN value IS NULL OR isnan(value) THEN NULL WHEN value >= 95 THEN 'Excellent' WHEN value >= 80 THEN 'Good'
         WHEN value >= 65 THEN 'Fair' WHEN value >= 45 THEN 'Marginal' ELSE 'Poor' END AS derived_class
  FROM d)
SELECT stated_class, derived_class, count(*) AS rows,
  CASE WHEN derived_class IS NULL THEN NULL ELSE coalesce(stated_class = derived_class, false) END AS agrees
FROM c GROUP BY stated_class, derived_class
