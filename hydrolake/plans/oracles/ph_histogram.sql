-- Fifty equal-width bins of valid sample pH, empty bins included.
WITH sv_all AS (
  SELECT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l, dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l, ccme_values, ccme_wqi FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')),
x AS (SELECT CASE WHEN regexp_full_match(trim(ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ph_ph_units) AS FLOAT) WHEN trim(ph_ph_units) = 'NaN' THEN 'NaN'::FLOAT END::DOUBLE AS x FROM (SELECT DISTINCT * FROM sv_all)),
v AS (SELECT x FROM x WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.x - r.lo) / (r.hi - r.lo) * 50) AS BIGINT) + 1, 50) END AS bin FROM v, r),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin, r.lo + (i - 1) * ((r.hi - r.lo) / 50) AS bin_lo, r.lo + i * ((r.hi - r.lo) / 50) AS bin_hi
         FROM r, range(1, 51) t(i) WHERE r.n > 0)
SELECT grid.bin, grid.bin_lo, grid.bin_hi, coalesce(c.rows, 0) AS rows FROM grid LEFT JOIN c ON grid.bin = c.bin
