-- The ten most frequent waterbody types among the valid samples.
WITH sv AS (
  SELECT DISTINCT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l,
    dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l,
    ccme_values, ccme_wqi
  FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor'))
SELECT CAST(row_number() OVER (ORDER BY rows DESC, waterbody_type ASC NULLS LAST) AS INTEGER) AS rank, waterbody_type, rows
FROM (SELECT waterbody_type, count(*) AS rows FROM sv GROUP BY waterbody_type)
QUALIFY rank <= 10
