"""Station operators against brute-force versions on made-up and stored rows."""

import itertools
import math
import os

from pyspark.sql import functions as F

from hydrolake.operators import stations as S
from hydrolake.plans import analytics, silver


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * S.EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def drift_rows(spark, rows):
    schema = "sampling_point_notation string, sampling_point_latitude string, sampling_point_longitude string"
    return S.coordinate_drift(spark.createDataFrame(rows, schema))


def test_coordinate_drift_brute_force(spark, monkeypatch):
    # Made-up positions: a code with several (and repeated) positions, a swapped pair, junk.
    rows = [("A-1", "52.0", "-1.0"), ("A-1", "52.00", "-1.0"), ("A-1", "-1.0", "52.0"), ("A-1", "n/a", "1"),
            ("B-1", "51.5", "0.1"), ("B-1", "51.5", "0.1"), (None, "1", "2")]
    rows += [("C-1", str(50 + i * 0.01), str(-2 + (i % 7) * 0.1)) for i in range(40)]
    monkeypatch.setattr(S, "DRIFT_BLOCK", 8)  # force several blocks per code
    got = {r.station_id: r for r in drift_rows(spark, rows).collect()}
    assert set(got) == {"A-1", "C-1"}
    for code in got:
        pos = {(float(la), float(lo)) for c, la, lo in rows if c == code
               and la.replace(".", "").replace("-", "").isdigit() and lo.replace(".", "").replace("-", "").isdigit()}
        want = max(haversine(a, b) for a, b in itertools.combinations(pos, 2))
        assert got[code].positions == len(pos)
        assert abs(got[code].max_km - want) < 1e-6 * max(1, want)


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, label in pairs:
        parent[find(("c", code))] = find(("l", label))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    out = {}
    for members in groups.values():
        codes = sorted(n[1] for n in members if n[0] == "c")
        labels = [n for n in members if n[0] == "l"]
        for c in codes:
            out[c] = (codes[0], len(codes), len(labels))
    return out


def test_identity_groups_chain(spark):
    # Made-up chain a-x-b-y-c plus a lone code with two labels.
    pairs = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("d", "w")]
    rows = pairs + [("e", None), (None, "x")]
    df = spark.createDataFrame(rows, "sampling_point_notation string, sampling_point_pref_label string")
    got = {r.station_id: (r.group_id, r.group_size, r.labels) for r in S.identity_groups(df).collect()}
    assert got == {**components(pairs), "e": ("e", 1, 0)}


def test_identity_groups_on_stored_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ov = silver.observations_valid(spark, root)
    pairs = {(r[0], r[1]) for r in ov.select("sampling_point_notation", "sampling_point_pref_label")
             .where("sampling_point_notation is not null and sampling_point_pref_label is not null").collect()}
    got = {r.station_id: (r.group_id, r.group_size, r.labels)
           for r in analytics.station_identity_groups(spark, root).collect()}
    assert got == components(pairs)


def test_label_conflicts(spark):
    pairs = [("a", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("c", "z"), (None, "x")]
    df = spark.createDataFrame(pairs, "sampling_point_notation string, sampling_point_pref_label string")
    got = sorted((r.kind, r.value, r.n_partners, r.partners) for r in S.label_conflicts(df).collect())
    assert got == [("code", "a", 2, ["x", "y"]), ("label", "y", 2, ["a", "b"])]


def test_dimension_is_capped_boxed_and_ordered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    dim = silver.station_dimension(spark, root).collect()
    matched = silver.stations_matched(spark, root).where(
        F.col("latitude").between(49, 61) & F.col("longitude").between(-9, 2)).collect()
    want = sorted((m.station_id, m.area_name) for m in matched)[:14]
    assert sorted((d.station_id, d.area_name) for d in dim) == want
