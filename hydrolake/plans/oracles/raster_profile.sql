-- Size, bands, cell size, bounds and band-1 cell counts per raster; no tiles gives NULL size and zero counts.
WITH px AS (
  SELECT t.raster_id, m.nodata, unnest(t.pixels) AS value
  FROM raster_tiles t JOIN raster_meta m ON t.raster_id = m.raster_id
  WHERE t.band = 1),
counts AS (
  SELECT raster_id,
    count(*) FILTER (WHERE value <> nodata AND NOT isnan(value) AND value >= 0) AS valid_cells,
    count(*) FILTER (WHERE value = nodata) AS nodata_cells,
    count(*) FILTER (WHERE value <> nodata AND (isnan(value) OR value < 0)) AS other_cells
  FROM px GROUP BY raster_id),
ext AS (
  SELECT raster_id, CAST(max(col0 + width) AS INTEGER) AS width, CAST(max(row0 + height) AS INTEGER) AS height,
    count(DISTINCT band) AS bands
  FROM raster_tiles GROUP BY raster_id)
SELECT m.raster_id, m.crs, e.width, e.height, coalesce(e.bands, 0) AS bands, m.dx, m.dy,
  m.x0 AS "left", m.y0 - e.height * m.dy AS bottom, m.x0 + e.width * m.dx AS "right", m.y0 AS top,
  coalesce(c.valid_cells, 0) AS valid_cells, coalesce(c.nodata_cells, 0) AS nodata_cells,
  coalesce(c.other_cells, 0) AS other_cells
FROM raster_meta m LEFT JOIN ext e ON m.raster_id = e.raster_id LEFT JOIN counts c ON m.raster_id = c.raster_id
