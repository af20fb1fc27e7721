"""Stations derived from the observation log, and their identity problems.

The log repeats a station's code, label and coordinates on every reading, and
one station may hold a large share of all rows. Every operator here therefore
reduces to distinct tuples with a hash aggregate first (partial aggregation
collapses a hot station on the map side) and only then ranks or joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions import to_double, to_float
from hydrolake.operators.quality import first_per_key
from hydrolake.operators.rows import filter_bbox
from hydrolake.operators.components import connected_components
from hydrolake.session import stage

EARTH_RADIUS_KM = 6371.0088


def stations_by_label(valid_observations: DataFrame) -> DataFrame:
    """One station per non-NULL label: the first by code, latitude, longitude.

    Coordinates are the label's texts read as 32-bit floats; NULLs sort last.
    Columns: area_name, station_id, latitude, longitude.
    """
    pts = (valid_observations.where(F.col("sampling_point_pref_label").isNotNull())
           .select(F.col("sampling_point_pref_label").alias("area_name"),
                   F.col("sampling_point_notation").alias("station_id"),
                   to_float("sampling_point_latitude", nan_text=False).alias("latitude"),
                   to_float("sampling_point_longitude", nan_text=False).alias("longitude"))
           .distinct())
    order = [F.col(c).asc_nulls_last() for c in ("station_id", "latitude", "longitude")]
    return first_per_key(pts, ["area_name"], order)


def stations_by_code(observations: DataFrame) -> DataFrame:
    """One row per non-NULL code from raw rows, for mapping.

    The row taken is the first by label, latitude, longitude (texts read as
    double) and region, NULLs last; `rows` counts the code's raw rows.
    """
    tuples = (observations.where(F.col("sampling_point_notation").isNotNull())
              .select(F.col("sampling_point_notation").alias("station_id"),
                      F.col("sampling_point_pref_label").alias("area_name"),
                      to_double("sampling_point_latitude").alias("latitude"),
                      to_double("sampling_point_longitude").alias("longitude"),
                      F.col("sampling_point_region").alias("region"))
              .groupBy("station_id", "area_name", "latitude", "longitude", "region")
              .agg(F.count(F.lit(1)).alias("n")))
    w_all = Window.partitionBy("station_id")
    order = [F.col(c).asc_nulls_last() for c in ("area_name", "latitude", "longitude", "region")]
    ranked = tuples.withColumn("rows", F.sum("n").over(w_all))
    return (first_per_key(ranked, ["station_id"], order)
            .select("station_id", "area_name", "latitude", "longitude", "region",
                    F.col("rows").cast("bigint").alias("rows")))


def match_stations(stations: DataFrame, valid_samples: DataFrame) -> DataFrame:
    """Stations whose label equals the `area` of some valid sample (exact text)."""
    # Distinct first: partial aggregation collapses a busy site before the shuffle.
    areas = valid_samples.select(F.col("area").alias("area_name")).distinct()
    return stations.join(areas, "area_name", "left_semi")


# Inclusive box around Great Britain: latitude 49 to 61, longitude -9 to 2.
NATIONAL_BOX = (49, 61, -9, 2)


def in_national_box(stations: DataFrame) -> DataFrame:
    """Stations whose float coordinates lie in the national box, inclusive."""
    return filter_bbox(stations, "latitude", "longitude", NATIONAL_BOX)


def first_stations(stations: DataFrame, limit: int | None) -> DataFrame:
    """The first `limit` stations by station_id, then area_name (all when None)."""
    if limit is None:
        return stations
    order = [F.col("station_id").asc_nulls_last(), F.col("area_name").asc_nulls_last()]
    return stations.orderBy(*order).limit(limit)


def label_pairs(valid_observations: DataFrame) -> DataFrame:
    """Distinct (code, label) pairs with both present."""
    return (valid_observations
            .where(F.col("sampling_point_notation").isNotNull()
                   & F.col("sampling_point_pref_label").isNotNull())
            .select(F.col("sampling_point_notation").alias("code"),
                    F.col("sampling_point_pref_label").alias("label"))
            .distinct())


def label_conflicts(valid_observations: DataFrame) -> DataFrame:
    """Codes with several labels and labels with several codes.

    Columns: kind ('code' or 'label'), value, n_partners, partners (sorted).
    """
    pairs = label_pairs(valid_observations)

    def side(kind, key, partner):
        return (pairs.groupBy(F.col(key).alias("value"))
                     .agg(F.array_sort(F.collect_list(partner)).alias("partners"))
                     .where(F.size("partners") > 1)
                     .select(F.lit(kind).alias("kind"), "value",
                             F.size("partners").cast("bigint").alias("n_partners"), "partners"))

    return side("code", "code", "label").unionByName(side("label", "label", "code"))


def identity_groups(valid_observations: DataFrame) -> DataFrame:
    """Station codes linked through shared labels, by connected components of the code-label graph.

    Columns: station_id, group_id (smallest code of the component), group_size (codes), labels.
    """
    # Code nodes sort before label nodes, so a component is named after its smallest code.
    pairs = stage(label_pairs(valid_observations).select(
        F.concat(F.lit("c"), "code").alias("a"), F.concat(F.lit("l"), "label").alias("b")), "identity-pairs")
    # Every code is a node, also one that never carries a label.
    code = F.concat(F.lit("c"), "sampling_point_notation")
    alone = valid_observations.where(code.isNotNull()).select(code.alias("a"), code.alias("b")).distinct()
    nodes = stage(connected_components(pairs.unionByName(alone)), "identity-groups")
    is_code = F.col("node").startswith("c")
    sizes = nodes.groupBy("component").agg(F.count_if(is_code).alias("group_size"), F.count_if(~is_code).alias("labels"))
    return nodes.where(is_code).join(sizes, "component").select(
        F.substring("node", 2, 1 << 30).alias("station_id"), F.substring("component", 2, 1 << 30).alias("group_id"),
        "group_size", "labels")


# Positions per block of the exact all-pairs search in coordinate_drift.
DRIFT_BLOCK = 2048


def _max_pair_km(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest haversine distance between the positions of one block pair."""
    lat = np.radians(pdf["lat"].to_numpy())
    lon = np.radians(pdf["lon"].to_numpy())
    side = pdf["side"].to_numpy()
    a = np.flatnonzero(side == 0)
    b = np.flatnonzero(side == 1)
    if len(b) == 0:
        b = a
    best = 0.0
    for start in range(0, len(a), 256):
        ia = a[start:start + 256]
        dlat = lat[ia][:, None] - lat[b][None, :]
        dlon = lon[ia][:, None] - lon[b][None, :]
        h = np.sin(dlat / 2) ** 2 + np.cos(lat[ia])[:, None] * np.cos(lat[b])[None, :] * np.sin(dlon / 2) ** 2
        d = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0)))
        best = max(best, float(d.max()))
    return pd.DataFrame({"station_id": [pdf["station_id"].iloc[0]], "max_km": [best]})


def coordinate_drift(observations: DataFrame) -> DataFrame:
    """Codes reported at two or more positions, with their largest great-circle distance.

    Positions are distinct (latitude, longitude) double pairs. The exact
    maximum needs every pair of a code's positions, so positions are split
    into blocks of at most DRIFT_BLOCK; each block pair is one group handled
    with NumPy, and no pair is ever materialised as a row. A code with many
    positions thus spreads over many tasks instead of one.
    Columns: station_id, positions, max_km.
    """
    pos = (observations.where(F.col("sampling_point_notation").isNotNull())
           .select(F.col("sampling_point_notation").alias("station_id"),
                   to_double("sampling_point_latitude").alias("lat"),
                   to_double("sampling_point_longitude").alias("lon"))
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .distinct())
    counts = (pos.groupBy("station_id").agg(F.count(F.lit(1)).alias("positions"))
                 .where(F.col("positions") >= 2))
    multi = pos.join(counts, "station_id")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("positions") / F.lit(DRIFT_BLOCK)))
    blocked = multi.withColumn("nb", blocks).withColumn(
        "blk", F.pmod(F.xxhash64("lat", "lon"), F.col("nb")))
    # Each position joins every block pair that contains its block.
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nb") - 1))).select(
        "station_id", "lat", "lon",
        F.least("blk", "other").alias("b1"), F.greatest("blk", "other").alias("b2"),
        F.when(F.col("blk") == F.least("blk", "other"), F.lit(0)).otherwise(F.lit(1)).alias("side"),
    )
    # Within a diagonal pair (b1 == b2) every position is on side 0 and pairs with itself.
    paired = paired.withColumn("side", F.when(F.col("b1") == F.col("b2"), F.lit(0)).otherwise(F.col("side")))
    best = (paired.groupBy("station_id", "b1", "b2")
                  .applyInPandas(_max_pair_km, "station_id string, max_km double")
                  .groupBy("station_id").agg(F.max("max_km").alias("max_km")))
    return counts.join(best, "station_id").select(
        "station_id", F.col("positions").cast("bigint"), "max_km")


__all__ = [
    "stations_by_label", "stations_by_code", "match_stations", "in_national_box",
    "first_stations", "label_conflicts", "identity_groups", "coordinate_drift",
]


def common_form(label: str) -> F.Column:
    """A label in lower case, with single spaces inside and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(label), r"(?U)\s+", " "))


def parts_of(text: F.Column, length: F.Column, edits: int, shifts: tuple[int, int]) -> F.Column:
    """The `edits` + 1 parts of a text of `length`, as found in `text` at all `shifts` of their places."""
    def part(i, shift):
        start, end = (F.floor(length * n / (edits + 1)).cast("int") for n in (i, i + 1))
        return F.struct(length.alias("length"), i.alias("part"),
                        F.substr(text, F.greatest(start + shift, F.lit(0)) + 1, end - start).alias("piece"))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.transform(
        F.sequence(*map(F.lit, shifts)), lambda shift: part(i, shift))))


def nearest_labels(left: DataFrame, left_label: str, right: DataFrame, right_label: str, most_edits: int) -> DataFrame:
    """Rows of `left` and `right` whose labels are nearest in edits of single characters, at most `most_edits`.

    Labels are compared in their common form; empty ones match nothing. All labels of `right` at the smallest number
    of edits appear. Of one more part than edits, one stays whole and moves by no more than the edits, so
    an equi-join on parts finds every pair without comparing all.
    """
    left = left.withColumn("_left", common_form(left_label)).where("_left != ''")
    right = right.withColumn("_right", common_form(right_label)).where("_right != ''")
    size = F.length("_left")
    lengths = F.sequence(F.greatest(size - most_edits, F.lit(1)), size + most_edits)
    found = F.flatten(F.transform(lengths, lambda n: parts_of(F.col("_left"), n, most_edits, (-most_edits, most_edits))))
    looked_up = left.select("_left").distinct().select("_left", F.inline(F.array_distinct(found)))
    parts = right.select("_right").distinct().select(
        "_right", F.inline(parts_of(F.col("_right"), F.length("_right"), most_edits, (0, 0))))
    pairs = (looked_up.join(parts, ["length", "part", "piece"]).select("_left", "_right").distinct()
                      .withColumn("edits", F.levenshtein("_left", "_right", most_edits)).where("edits >= 0"))
    least = pairs.groupBy("_left").agg(F.min("edits").alias("edits"))
    return (pairs.join(least, ["_left", "edits"]).join(left, "_left").join(right, "_right").drop("_left", "_right"))
