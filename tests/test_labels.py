"""Similar labels and change points against plain versions on made-up rows."""

import random
import statistics

from hydrolake.operators.stations import nearest_labels
from hydrolake.plans import analytics


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_labels_finds_every_pair(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aBé ") for _ in range(rng.randint(0, 9)))
    left, right = sorted({word() for _ in range(150)}), sorted({word() for _ in range(150)})
    form = lambda text: " ".join(text.lower().split())
    expected = set()
    for a in filter(form, left):
        near = {b: edits(form(a), form(b)) for b in right if form(b)}
        expected |= {(a, b, n) for b, n in near.items() if n == min(near.values()) and n <= 2}
    rows = lambda texts, name: spark.createDataFrame([(t,) for t in [*texts, None]], f"{name} string")
    got = nearest_labels(rows(left, "site"), "site", rows(right, "label"), "label", 2)
    got = [(r.site, r.label, r.edits) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_change_points(spark, monkeypatch):
    series = {"steady": [2.0] * 5, "jump": [2.0, 2.0, 2.0, 2.5, 2.0], "noisy": [1.0, 2.0, 3.0, 4.0, 50.0], "short": [1.0, 1.0, 9.0]}
    rows = [(s, 2000 + 2 * i, "0061", v) for s, values in series.items() for i, v in enumerate(values)]
    rows += [("steady", 2009, "0061", float("nan")), (None, 2001, "0061", 1.0)]
    results = spark.createDataFrame(rows, "station_id string, year int, determinand_notation string, result_clean float")
    monkeypatch.setattr(analytics, "station_results", lambda spark, root: results)
    got = {(r.station_id, r.year): r for r in analytics.station_change_points(spark, "").collect()}
    assert set(got) == {("jump", 2006), ("noisy", 2008)}
    assert got["jump", 2006].earlier_sd == 0 and got["noisy", 2008].earlier_years == 4
    assert abs(got["noisy", 2008].earlier_sd - statistics.stdev([1, 2, 3, 4])) < 1e-12
