-- Each labelled station's cell on the 2020 density raster, and whether the cell is on the grid.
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
m AS (SELECT x0, y0, dx, dy FROM raster_meta WHERE raster_id = 'popdens_2020'),
g AS (SELECT max(row0 + height) AS height, max(col0 + width) AS width FROM raster_tiles WHERE raster_id = 'popdens_2020'),
cells AS (
  SELECT s.area_name, s.station_id,
    CAST(floor((m.y0 - s.latitude::DOUBLE) / m.dy) AS BIGINT) AS cell_row,
    CAST(floor((s.longitude::DOUBLE - m.x0) / m.dx) AS BIGINT) AS cell_col
  FROM s, m)
SELECT area_name, station_id, cell_row, cell_col,
  cell_row >= 0 AND cell_row < g.height AND cell_col >= 0 AND cell_col < g.width AS in_grid
FROM cells, g
