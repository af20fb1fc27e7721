-- Sample nitrate against 0117 observed at the same-named site on the same day.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(trim(result), '<', ''), '>', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(replace(replace(trim(result), '<', ''), '>', '') AS FLOAT) END AS result_clean
  FROM water_observations),
v AS (
  SELECT * FROM c
  WHERE starts_with(id, 'http')
    AND regexp_full_match(trim(sampling_point_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(sampling_point_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND NOT (determinand_notation = '0061' AND (result_clean < 0 OR result_clean > 14))
    AND NOT (determinand_notation = '0076' AND (result_clean < -10 OR result_clean > 50))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    sampling_point_notation ASC NULLS LAST, sampling_point_pref_label ASC NULLS LAST,
    sampling_point_longitude ASC NULLS LAST, sampling_point_latitude ASC NULLS LAST,
    sampling_point_region ASC NULLS LAST, sampling_point_area ASC NULLS LAST,
    sampling_point_sub_area ASC NULLS LAST, sampling_point_status ASC NULLS LAST,
    sampling_point_type ASC NULLS LAST, phenomenon_time ASC NULLS LAST, sampling_purpose ASC NULLS LAST,
    sample_material_type ASC NULLS LAST, determinand_notation ASC NULLS LAST,
    determinand_pref_label ASC NULLS LAST, result ASC NULLS LAST, unit ASC NULLS LAST) = 1),
sv_all AS (
  SELECT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l, dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l, ccme_values, ccme_wqi FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')),
s AS (
  SELECT DISTINCT area AS area_name, try_strptime(sample_date, '%d-%m-%Y')::DATE AS day, CASE WHEN regexp_full_match(trim(nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nitrate_mg_l) AS FLOAT) WHEN trim(nitrate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS sample_nitrate
  FROM (SELECT DISTINCT * FROM sv_all) WHERE regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')),
o AS (
  SELECT sampling_point_pref_label AS area_name,
    CASE WHEN regexp_full_match(phenomenon_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(phenomenon_time, '%Y-%m-%d %H:%M:%S')::DATE END AS day, result_clean
  FROM v WHERE determinand_notation = '0117' AND result_clean IS NOT NULL),
a AS (SELECT area_name, day, count(*) AS obs_count, avg(result_clean::DOUBLE) AS obs_mean FROM o WHERE day IS NOT NULL GROUP BY area_name, day)
SELECT s.area_name, s.day, s.sample_nitrate, a.obs_count, a.obs_mean, abs(s.sample_nitrate::DOUBLE - a.obs_mean) AS abs_diff
FROM s JOIN a ON s.area_name = a.area_name AND s.day = a.day WHERE s.day IS NOT NULL
