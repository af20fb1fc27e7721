"""Population rasters as tables, and window means around points.

A raster arrives as metadata (`raster_id, crs, x0, y0, dx, dy, nodata`; north-up
grid, top-left corner, positive steps in degrees) and tiles of band values
(`row0, col0, height, width, pixels` row-major). Cells are unpacked with
`posexplode`; a point's neighbourhood is a square of cells found by an
equi-join on cell coordinates, so no pixel ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.session import ensure_checkpoint_dir

# Tiles hold at most this many cells per side; used to bin probes and tiles.
TILE_BIN = 64


def window_k(radius_km: float) -> int:
    """Half-width in cells of the square window: max(1, trunc(radius))."""
    return max(1, int(radius_km))


def valid_cell(value, nodata):
    return (value != nodata) & ~F.isnan(value) & (value >= 0)


def raster_cells(tiles: DataFrame, meta: DataFrame) -> DataFrame:
    """Band 1 as one row per cell that is not nodata, not NaN and >= 0.

    `raster_id, cell_row, cell_col, value` with value the stored float.
    """
    nodata = meta.select("raster_id", "nodata")
    # One metadata row per raster: a catalog-sized table.
    t = tiles.where(F.col("band") == 1).join(F.broadcast(nodata), "raster_id")
    cells = t.select("raster_id", "row0", "col0", "width", "nodata",
                     F.posexplode("pixels").alias("i", "value"))
    return (cells
            .where(valid_cell(F.col("value"), F.col("nodata")))
            .select("raster_id",
                    (F.col("row0") + F.expr("i div width")).cast("int").alias("cell_row"),
                    (F.col("col0") + F.col("i") % F.col("width")).cast("int").alias("cell_col"),
                    "value"))


def raster_profile(tiles: DataFrame, meta: DataFrame) -> DataFrame:
    """Size, band count, cell size, bounds and cell counts per raster.

    Counts come from higher-order `filter` over each tile's pixel array, so the
    tiles are never exploded to cells for this report.
    """
    nodata = meta.select("raster_id", "nodata")
    # One metadata row per raster: a catalog-sized table.
    t = tiles.join(F.broadcast(nodata), "raster_id")
    band1 = F.col("band") == 1

    def count_pixels(pred):
        return F.when(band1, F.size(F.filter("pixels", pred))).otherwise(0)

    per_tile = t.select(
        "raster_id", "band",
        (F.col("col0") + F.col("width")).alias("right_col"),
        (F.col("row0") + F.col("height")).alias("bottom_row"),
        count_pixels(lambda x: valid_cell(x, F.col("nodata"))).alias("valid"),
        count_pixels(lambda x: x == F.col("nodata")).alias("nod"),
        count_pixels(lambda x: (x != F.col("nodata")) & (F.isnan(x) | (x < 0))).alias("other"),
    )
    stats = per_tile.groupBy("raster_id").agg(
        F.max("right_col").cast("int").alias("width"),
        F.max("bottom_row").cast("int").alias("height"),
        F.count_distinct("band").alias("bands"),
        F.sum("valid").alias("valid_cells"),
        F.sum("nod").alias("nodata_cells"),
        F.sum("other").alias("other_cells"),
    )
    m = meta.join(stats, "raster_id", "left")
    return m.select(
        "raster_id", "crs", "width", "height",
        F.coalesce("bands", F.lit(0)).cast("bigint").alias("bands"),
        "dx", "dy",
        F.col("x0").alias("left"),
        (F.col("y0") - F.col("height") * F.col("dy")).alias("bottom"),
        (F.col("x0") + F.col("width") * F.col("dx")).alias("right"),
        F.col("y0").alias("top"),
        F.coalesce("valid_cells", F.lit(0)).cast("bigint").alias("valid_cells"),
        F.coalesce("nodata_cells", F.lit(0)).cast("bigint").alias("nodata_cells"),
        F.coalesce("other_cells", F.lit(0)).cast("bigint").alias("other_cells"),
    )


def raster_meta_row(meta: DataFrame, raster_id: str) -> DataFrame:
    """The single metadata row of one raster."""
    return meta.where(F.col("raster_id") == raster_id)


def point_to_cell(points: DataFrame, meta_row: DataFrame, lat: str = "latitude",
                  lon: str = "longitude") -> DataFrame:
    """Add `cell_row`, `cell_col` (bigint): the cell holding (lon, lat), no reprojection.

    `meta_row` holds the raster's one metadata row; its values enter as scalar
    subqueries. Coordinates are widened to double before the affine step.
    """
    x0, y0, dx, dy = (meta_row.select(c).scalar() for c in ("x0", "y0", "dx", "dy"))
    return points.withColumns({
        "cell_row": F.floor((y0 - F.col(lat).cast("double")) / dy),
        "cell_col": F.floor((F.col(lon).cast("double") - x0) / dx),
    })


def _bin(c):
    return F.floor(c / F.lit(TILE_BIN))


def cells_near(tiles: DataFrame, meta: DataFrame, raster_id: str,
               probes: DataFrame) -> DataFrame:
    """Valid cells of one raster, read only from tiles that some probe cell falls in.

    Probe cells (`r`, `c`) and tile extents are binned on a coarse grid; a
    semi-join on the bins keeps the tiles a probe may touch, so a large raster
    is never unpacked in full for a few thousand stations.
    """
    t = tiles.where(F.col("raster_id") == raster_id)
    probe_bins = probes.select(_bin(F.col("r")).alias("br"), _bin(F.col("c")).alias("bc")).distinct()
    row_bins = F.sequence(_bin(F.col("row0")), _bin(F.col("row0") + F.col("height") - 1))
    col_bins = F.sequence(_bin(F.col("col0")), _bin(F.col("col0") + F.col("width") - 1))
    tile_bins = (t.select("raster_id", "band", "row0", "col0", "width",
                          F.explode(row_bins).alias("br"))
                  .withColumn("bc", F.explode(col_bins)))
    keys = (tile_bins.join(probe_bins, ["br", "bc"], "left_semi")
                     .select("raster_id", "band", "row0", "col0").distinct())
    needed = t.join(keys, ["raster_id", "band", "row0", "col0"], "left_semi")
    return raster_cells(needed, meta)


def focal_mean(points: DataFrame, key: list[str], tiles: DataFrame, meta: DataFrame,
               raster_id: str, radii_km: list[float]) -> DataFrame:
    """Mean of valid cells in the square window around each point, for several radii.

    `points` carries non-NULL, unique `key` columns and float `latitude`,
    `longitude`. For each radius r the window is the cells within
    k = max(1, trunc(r)) rows and columns of the point's cell; cells outside
    the grid do not exist. The located points are checkpointed once (they are
    read by the probe side and by the final join), the offsets are exploded
    once at the largest k and joined to the cells on (row, col); each radius is
    then a conditional average over the same matches. Result: every column of
    `points`, then `radius_km`, `k`, `population_density` (float, 0.0 without
    valid cells) and `n_cells`, one row per point and radius.
    """
    ensure_checkpoint_dir(points.sparkSession)
    meta_row = raster_meta_row(meta, raster_id)
    located = point_to_cell(points, meta_row).checkpoint(eager=True)
    kmax = max(window_k(r) for r in radii_km)
    offsets = F.sequence(F.lit(-kmax), F.lit(kmax))
    near_grid = F.col("cell_row").between(-(1 << 40), 1 << 40) & F.col("cell_col").between(-(1 << 40), 1 << 40)
    probes = (located.where(near_grid).select(*key, "cell_row", "cell_col", F.explode(offsets).alias("dr"))
                     .select(*key, "cell_row", "cell_col", "dr", F.explode(offsets).alias("dc"))
                     .select(*key, "dr", "dc",
                             (F.col("cell_row") + F.col("dr")).alias("r"),
                             (F.col("cell_col") + F.col("dc")).alias("c")))
    cells = cells_near(tiles, meta, raster_id, probes).select(
        F.col("cell_row").cast("bigint").alias("r"), F.col("cell_col").cast("bigint").alias("c"), "value")
    matched = probes.join(cells, ["r", "c"]).withColumn(
        "ring", F.greatest(F.abs("dr"), F.abs("dc")))
    aggs = []
    for i, r in enumerate(radii_km):
        k = window_k(r)
        inside = F.col("ring") <= k
        aggs += [F.avg(F.when(inside, F.col("value").cast("double"))).alias(f"m{i}"),
                 F.count(F.when(inside, F.lit(1))).alias(f"n{i}")]
    stats = matched.groupBy(*key).agg(*aggs)
    per_point = located.join(stats, key, "left")
    entries = F.array(*[
        F.struct(F.lit(float(r)).alias("radius_km"), F.lit(window_k(r)).alias("k"),
                 F.coalesce(F.col(f"m{i}"), F.lit(0.0)).cast("float").alias("population_density"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("n_cells"))
        for i, r in enumerate(radii_km)
    ])
    return per_point.select(*points.columns, F.explode(entries).alias("e")).select(*points.columns, "e.*")
