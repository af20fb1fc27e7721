"""Raster cells and window means against a NumPy version of the grid."""

import math
import os

import numpy as np
import pyarrow.parquet as pq

from hydrolake.operators import raster as R
from hydrolake.plans import analytics, silver


def grid(root, raster_id):
    meta = {r["raster_id"]: r for r in pq.read_table(f"{root}/raster_meta.parquet").to_pylist()}[raster_id]
    tiles = [t for t in pq.read_table(f"{root}/raster_tiles.parquet").to_pylist()
             if t["raster_id"] == raster_id and t["band"] == 1]
    h = max(t["row0"] + t["height"] for t in tiles)
    w = max(t["col0"] + t["width"] for t in tiles)
    g = np.full((h, w), np.nan, dtype=np.float32)
    for t in tiles:
        g[t["row0"]:t["row0"] + t["height"], t["col0"]:t["col0"] + t["width"]] = \
            np.array(t["pixels"], dtype=np.float32).reshape(t["height"], t["width"])
    return meta, g


def test_window_side_from_radius():
    assert [2 * R.window_k(r) + 1 for r in (0.2, 1.9, 2, 5)] == [3, 3, 5, 11]


def test_cells_match_numpy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    meta, g = grid(root, "popdens_2020")
    valid = (g != meta["nodata"]) & ~np.isnan(g) & (g >= 0)
    cells = analytics.raster_cells(spark, root).where("raster_id = 'popdens_2020'")
    assert cells.count() == int(valid.sum())
    prof = {r.raster_id: r for r in analytics.raster_profile(spark, root).collect()}["popdens_2020"]
    assert (prof.height, prof.width) == g.shape
    assert prof.valid_cells == int(valid.sum())
    assert prof.nodata_cells == int((g == meta["nodata"]).sum())


def test_focal_mean_matches_numpy_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    meta, g = grid(root, "popdens_2020")
    got = {r.area_name: r for r in silver.station_focal_density(spark, root, radius_km=2.0).collect()}
    stations = silver.stations_by_label(spark, root).collect()
    assert len(got) == len(stations)
    for s in stations:
        row = math.floor((meta["y0"] - float(s.latitude)) / meta["dy"])
        col = math.floor((float(s.longitude) - meta["x0"]) / meta["dx"])
        lo_r, lo_c = max(row - 2, 0), max(col - 2, 0)
        win = g[lo_r:max(row + 3, 0), lo_c:max(col + 3, 0)]
        vals = win[(win != meta["nodata"]) & ~np.isnan(win) & (win >= 0)]
        want = float(np.float32(vals.astype(np.float64).mean())) if vals.size else 0.0
        assert got[s.area_name].n_cells == vals.size
        assert abs(got[s.area_name].population_density - want) <= 1e-3 * max(1.0, abs(want))


def test_made_up_window_with_nodata_nan_and_negative(spark):
    # Made-up 3x3 raster: 0..5, nodata, -1 and NaN; the point sits on the centre cell.
    meta = spark.createDataFrame([("r", "EPSG:4326", 0.0, 3.0, 1.0, 1.0, -99999.0)],
                                 "raster_id string, crs string, x0 double, y0 double, dx double, dy double, nodata double")
    pixels = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, -99999.0, -1.0, float("nan")]
    tiles = spark.createDataFrame([("r", 1, 0, 0, 3, 3, pixels)],
                                  "raster_id string, band int, row0 int, col0 int, height int, width int, pixels array<float>")
    pts = spark.createDataFrame([("p", 1.5, 1.5), ("off", 50.0, 50.0)], "name string, latitude float, longitude float")
    got = {r.name: r for r in R.focal_mean(pts, ["name"], tiles, meta, "r", [1.0]).collect()}
    assert got["p"].population_density == 2.5 and got["p"].n_cells == 6
    assert got["off"].population_density == 0.0 and got["off"].n_cells == 0


def test_radii_never_lose_cells(spark, data_dir):
    rows = silver.station_density_radii(spark, os.path.join(data_dir, "sf0.01")).collect()
    by_station = {}
    for r in rows:
        by_station.setdefault(r.area_name, []).append((r.radius_km, r.n_cells))
    for v in by_station.values():
        counts = [n for _, n in sorted(v)]
        assert counts == sorted(counts)
