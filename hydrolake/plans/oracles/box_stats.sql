-- Interpolated quartiles, whiskers and counts beyond them for Gold temperature, pH and density.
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
p AS (
  SELECT DISTINCT sampling_point_pref_label AS area_name, sampling_point_notation AS station_id,
    TRY_CAST(trim(sampling_point_latitude) AS FLOAT) AS latitude,
    TRY_CAST(trim(sampling_point_longitude) AS FLOAT) AS longitude
  FROM v WHERE sampling_point_pref_label IS NOT NULL),
s AS (
  SELECT area_name, station_id, latitude, longitude FROM p
  QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY station_id ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) = 1),
sv AS (
  SELECT area FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')),
sv_all AS (
  SELECT country, area, waterbody_type, sample_date, ammonia_mg_l, biochemical_oxygen_demand_mg_l, dissolved_oxygen_mg_l, orthophosphate_mg_l, ph_ph_units, temperature_cel, nitrogen_mg_l, nitrate_mg_l, ccme_values, ccme_wqi FROM water_samples
  WHERE waterbody_type NOT IN (' THROCKMORTON', ' FE')
    AND regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND CASE WHEN regexp_full_match(trim(temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(temperature_cel) AS FLOAT) END BETWEEN -10 AND 60
    AND ccme_wqi IN ('Excellent', 'Good', 'Fair', 'Marginal', 'Poor')),
m AS (SELECT x0, y0, dx, dy, nodata FROM raster_meta WHERE raster_id = 'popdens_2020'),
cells AS (
  SELECT t.row0 + (u.i // t.width) AS r, t.col0 + (u.i % t.width) AS c, t.pixels[u.i + 1] AS value
  FROM raster_tiles t, LATERAL (SELECT unnest(range(0, len(t.pixels))) AS i) u
  WHERE t.raster_id = 'popdens_2020' AND t.band = 1),
valid AS (SELECT r, c, value FROM cells, m WHERE value <> m.nodata AND NOT isnan(value) AND value >= 0),
chosen AS (
  SELECT * FROM s
  WHERE area_name IN (SELECT area FROM sv) AND latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 2
  ORDER BY station_id ASC NULLS LAST, area_name ASC NULLS LAST LIMIT 14),
pts AS (
  SELECT chosen.*, floor((m.y0 - latitude::DOUBLE) / m.dy) AS pr, floor((longitude::DOUBLE - m.x0) / m.dx) AS pc
  FROM chosen, m),
dens AS (
  SELECT p.area_name, coalesce(avg(v.value::DOUBLE), 0.0)::FLOAT AS population_density
  FROM pts p LEFT JOIN valid v ON v.r BETWEEN p.pr - 5 AND p.pr + 5 AND v.c BETWEEN p.pc - 5 AND p.pc + 5
  GROUP BY p.area_name),
sv_distinct AS (SELECT DISTINCT * FROM sv_all),
gold AS (
SELECT p.station_id,
  CASE WHEN regexp_full_match(substr(sv.sample_date, 7, 4), '[0-9]{4}') THEN CAST(substr(sv.sample_date, 7, 4) AS INTEGER) END AS year,
  sv.country,
  sv.area,
  sv.waterbody_type,
  sv.sample_date,
  CASE WHEN regexp_full_match(trim(sv.ammonia_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.ammonia_mg_l) AS FLOAT) WHEN trim(sv.ammonia_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS ammonia_mg_l,
  CASE WHEN regexp_full_match(trim(sv.biochemical_oxygen_demand_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.biochemical_oxygen_demand_mg_l) AS FLOAT) WHEN trim(sv.biochemical_oxygen_demand_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS biochemical_oxygen_demand_mg_l,
  CASE WHEN regexp_full_match(trim(sv.dissolved_oxygen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.dissolved_oxygen_mg_l) AS FLOAT) WHEN trim(sv.dissolved_oxygen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS dissolved_oxygen_mg_l,
  CASE WHEN regexp_full_match(trim(sv.orthophosphate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.orthophosphate_mg_l) AS FLOAT) WHEN trim(sv.orthophosphate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS orthophosphate_mg_l,
  CASE WHEN regexp_full_match(trim(sv.ph_ph_units), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.ph_ph_units) AS FLOAT) WHEN trim(sv.ph_ph_units) = 'NaN' THEN 'NaN'::FLOAT END AS ph_ph_units,
  CASE WHEN regexp_full_match(trim(sv.temperature_cel), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.temperature_cel) AS FLOAT) WHEN trim(sv.temperature_cel) = 'NaN' THEN 'NaN'::FLOAT END AS temperature_cel,
  CASE WHEN regexp_full_match(trim(sv.nitrogen_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.nitrogen_mg_l) AS FLOAT) WHEN trim(sv.nitrogen_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS nitrogen_mg_l,
  CASE WHEN regexp_full_match(trim(sv.nitrate_mg_l), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.nitrate_mg_l) AS FLOAT) WHEN trim(sv.nitrate_mg_l) = 'NaN' THEN 'NaN'::FLOAT END AS nitrate_mg_l,
  CASE WHEN regexp_full_match(trim(sv.ccme_values), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sv.ccme_values) AS FLOAT) WHEN trim(sv.ccme_values) = 'NaN' THEN 'NaN'::FLOAT END AS ccme_values,
  sv.ccme_wqi,
  d.population_density
FROM sv_distinct sv JOIN pts p ON sv.area = p.area_name JOIN dens d ON p.area_name = d.area_name),
bv AS (SELECT * FROM (SELECT 'temperature_cel' AS column_name, temperature_cel::DOUBLE AS value FROM gold
                     UNION ALL SELECT 'ph_ph_units', ph_ph_units::DOUBLE FROM gold
                     UNION ALL SELECT 'population_density', population_density::DOUBLE FROM gold)
      WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM bv GROUP BY column_name),
wk AS (SELECT q.column_name, q.q1, q.median, q.q3,
              min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
              max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
       FROM q JOIN bv v ON q.column_name = v.column_name GROUP BY q.column_name, q.q1, q.median, q.q3)
SELECT wk.column_name, wk.q1, wk.median, wk.q3, wk.whisker_low, wk.whisker_high,
  count(*) FILTER (WHERE v.value < wk.whisker_low OR v.value > wk.whisker_high) AS beyond
FROM wk JOIN bv v ON wk.column_name = v.column_name
GROUP BY wk.column_name, wk.q1, wk.median, wk.q3, wk.whisker_low, wk.whisker_high
