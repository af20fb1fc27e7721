"""Censored statistics, seasonal trends and nearest readings against plain Python."""

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from hydrolake.operators.series import censored_statistics, nearest_in_time, seasonal_trend


def censored_by_hand(rows):
    """n, censored, mean and quartiles by the definition, value by value."""
    known = sorted({v for v, c in rows if not c})
    if not known:
        return None

    def share(x):
        return math.prod(1 - sum(v == u and not c for v, c in rows) / sum(v <= u for v, _ in rows) for u in known if u > x)

    below = {u: share(u) * (1 - sum(v == u and not c for v, c in rows) / sum(v <= u for v, _ in rows)) for u in known}
    rest = below[known[0]]
    mean = sum(u * (share(u) - below[u]) for u in known) + rest * min(v for v, _ in rows)
    quartiles = [None if rest >= p - 1e-9 else next(u for u in known if share(u) >= p - 1e-9) for p in (0.25, 0.5, 0.75)]
    return [len(rows), sum(c for _, c in rows), mean, *quartiles]


def test_censored_statistics(spark):
    draw = random.Random(1)
    groups = {g: [(float(draw.randrange(1, 7)), draw.random() < g / 20) for _ in range(draw.randrange(1, 12))] for g in range(20)}
    # A worked example: of 1, <2 and 4, the 4 weighs 1/3; 1 and what lies below 2 share the rest.
    groups[99] = [(1.0, False), (2.0, True), (4.0, False)]
    rows = spark.createDataFrame([(g or None, v, c) for g, own in groups.items() for v, c in own], "g int, v float, c boolean")
    found = {r.g or 0: list(r)[1:] for r in censored_statistics(rows, ["g"], "v", "c").collect()}
    wanted = {g: censored_by_hand(own) for g, own in groups.items()}
    assert found.keys() == {g for g, w in wanted.items() if w}
    for g, row in found.items():
        assert row[:2] + row[3:] == wanted[g][:2] + wanted[g][3:] and row[2] == pytest.approx(wanted[g][2]), groups[g]
    assert found[99] == [3, 1, pytest.approx(2.0), 1.0, 1.0, 4.0]
    assert found[0][2] == pytest.approx(statistics.mean(v for v, _ in groups[0]))


def trend_by_hand(rows):
    months = {}
    for year, month, value in rows:
        months.setdefault(month, {}).setdefault(year, []).append(value)
    changes, v = [], 0
    for own in months.values():
        own = {y: statistics.median(x) for y, x in own.items()}
        changes += [(own[b] - own[a]) / (b - a) for a, b in itertools.combinations(sorted(own), 2)]
        sizes = [list(own.values()).count(x) for x in set(own.values())]
        v += sum(f * t * (t - 1) * (2 * t + 5) for f, t in [(1, len(own)), *[(-1, t) for t in sizes]]) / 18
    s = sum((c > 0) - (c < 0) for c in changes)
    return changes and [len(changes), s, (s - (s > 0) + (s < 0)) / math.sqrt(v) if s else 0.0, statistics.median(changes)]


def test_seasonal_trend(spark):
    draw = random.Random(2)
    groups = {g: [(draw.randrange(2000, 2000 + g), draw.randrange(1, 4), g % 3 * 0.1 * i + draw.randrange(4)) for i in range(3 * g)]
              for g in range(1, 12)}
    rows = spark.createDataFrame([(g, *r) for g, own in groups.items() for r in own], "g int, y int, m int, x double")
    wanted = {g: trend_by_hand(own) for g, own in groups.items()}
    found = {r.g: list(r)[1:] for r in seasonal_trend(rows, ["g"], "y", "m", "x").collect()}
    assert found == {g: pytest.approx(w) for g, w in wanted.items() if w}
    turned = {r.g: list(r)[1:] for r in seasonal_trend(rows.withColumn("x", -F.col("x")), ["g"], "y", "m", "x").collect()}
    assert turned == {g: pytest.approx([p, -s, -z, -slope]) for g, (p, s, z, slope) in found.items()}


def test_nearest_reading_in_time(spark):
    draw, start = random.Random(3), dt.date(2020, 1, 1)
    day = lambda: start + dt.timedelta(draw.randrange(120))
    asked = {(draw.choice("ab"), day()) for _ in range(60)}
    readings = [(draw.choice("ab"), day(), draw.randrange(5)) for _ in range(30)]
    wanted = {}
    for key, own in asked:
        fits = [(abs((d - own).days), d, n) for k, d, n in readings if k == key and abs((d - own).days) <= 6]
        if fits:
            _, d, n = min(fits)
            wanted[key, own] = (d, n, (d - own).days)
    table = spark.createDataFrame(readings, "k string, day date, n int").select("k", "day", F.struct("day", "n").alias("reading"))
    found = nearest_in_time(spark.createDataFrame(sorted(asked), "k string, day date"), table, ["k"], 6).collect()
    assert {(r.k, r.day): (*r.reading, r.days_apart) for r in found} == wanted and len(found) == len(wanted)


def test_nearest_readings_are_found_without_reading_on_for_each_row(spark, capsys):
    days = spark.createDataFrame([("a", dt.date(2020, 1, 1))], "k string, day date")
    nearest_in_time(days, days.withColumn("reading", F.struct("day")), ["k"], 6).explain()
    plan = capsys.readouterr().out
    assert plan.count("+- Window") == 1 and "unboundedfollowing" not in plan
