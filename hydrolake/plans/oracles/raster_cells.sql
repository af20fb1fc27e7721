-- Band-1 cells of every raster that are not nodata, not NaN and not negative.
WITH px AS (
  SELECT t.raster_id, t.row0, t.col0, t.width, m.nodata, u.i - 1 AS i, t.pixels[u.i] AS value
  FROM raster_tiles t JOIN raster_meta m ON t.raster_id = m.raster_id,
       LATERAL (SELECT unnest(range(1, len(t.pixels) + 1)) AS i) u
  WHERE t.band = 1)
SELECT raster_id, CAST(row0 + i // width AS INTEGER) AS cell_row, CAST(col0 + i % width AS INTEGER) AS cell_col, value
FROM px WHERE value <> nodata AND NOT isnan(value) AND value >= 0
