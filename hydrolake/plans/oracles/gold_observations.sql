-- Gold observations: every valid observation with year, label and the density of its station where known.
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
dim AS (SELECT p.station_id, arg_min(d.population_density, p.area_name) AS population_density
        FROM pts p JOIN dens d ON p.area_name = d.area_name GROUP BY p.station_id)
SELECT v.sampling_point_notation AS station_id,
  CASE WHEN regexp_full_match(substr(v.phenomenon_time, 1, 4), '[0-9]{4}') THEN CAST(substr(v.phenomenon_time, 1, 4) AS INTEGER) END AS year,
  v.id, v.sampling_point_pref_label AS area_name, v.sampling_point_status, v.sampling_point_type,
  v.phenomenon_time, v.sampling_purpose, v.sample_material_type, v.determinand_notation,
  v.determinand_pref_label, v.result_clean, v.unit, dim.population_density
FROM v LEFT JOIN dim ON v.sampling_point_notation = dim.station_id
