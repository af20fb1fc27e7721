"""Profile operators against NumPy on the stored samples and made-up columns."""

import math
import os

import numpy as np
import pytest

from hydrolake.operators import profile as P
from hydrolake.plans import reports, silver
from hydrolake.schemas import SAMPLE_MEASURES


@pytest.fixture(scope="module")
def typed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = silver.samples_typed(spark, root)
    pdf = df.toPandas()
    return df, {c: pdf[c].dropna().astype("float64").to_numpy() for c in SAMPLE_MEASURES}


def clean(v):
    v = v[~np.isnan(v)]
    return np.sort(v)


def test_describe_exact(typed):
    df, cols = typed
    got = {r.column_name: r for r in P.describe_numeric(df, SAMPLE_MEASURES).collect()}
    for c, v in cols.items():
        v = clean(v)
        r = got[c]
        assert r.n == len(v)
        assert math.isclose(r.mean, v.mean(), rel_tol=1e-9)
        assert math.isclose(r.stddev, v.std(ddof=1), rel_tol=1e-9)
        assert (r.min, r.max) == (v.min(), v.max())
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert getattr(r, name) == np.quantile(v, q, method="inverted_cdf")


def test_describe_approx_within_rank_tolerance(typed):
    df, cols = typed
    got = {r.column_name: r for r in P.describe_numeric(df, SAMPLE_MEASURES, exact=False).collect()}
    for c, v in cols.items():
        v = clean(v)
        n = len(v)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            x = getattr(got[c], name)
            exact_rank = np.searchsorted(v, np.quantile(v, q, method="inverted_cdf"), side="left")
            lo, hi = np.searchsorted(v, x, side="left"), np.searchsorted(v, x, side="right") - 1
            assert x in v and (lo - 0.01 * n <= exact_rank <= hi + 0.01 * n)


def test_iqr_and_zscore(typed):
    df, cols = typed
    iqr = {r.column_name: r for r in P.iqr_outliers(df, SAMPLE_MEASURES).collect()}
    z = {r.column_name: r for r in P.zscore_outliers(df, SAMPLE_MEASURES).collect()}
    for c, v in cols.items():
        v = clean(v)
        q1, q3 = np.quantile(v, [0.25, 0.75], method="inverted_cdf")
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert iqr[c].outliers == int(((v < lo) | (v > hi)).sum())
        m, s = v.mean(), v.std(ddof=1)
        assert z[c].outliers == int(((v < m - 3 * s) | (v > m + 3 * s)).sum())


def test_skewness_known_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = P.skewness_profile(df, ["x"]).first()
    assert r.n == 4 and round(r.skewness, 3) == 1.764
    const = spark.createDataFrame([(2.0,), (2.0,), (2.0,)], "x double")
    assert P.skewness_profile(const, ["x"]).first().skewness is None


def test_correlation_against_numpy(typed, spark):
    df, _ = typed
    pdf = df.toPandas()
    got = {(r.col_a, r.col_b): r for r in P.correlation_matrix(df, SAMPLE_MEASURES).collect()}
    assert len(got) == 36
    for (a, b), r in got.items():
        x, y = pdf[a].astype("float64").to_numpy(), pdf[b].astype("float64").to_numpy()
        keep = ~np.isnan(x) & ~np.isnan(y)
        assert r.n == keep.sum()
        if r.r is not None:
            assert -1 <= r.r <= 1
            assert math.isclose(r.r, np.corrcoef(x[keep], y[keep])[0, 1], rel_tol=1e-6, abs_tol=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    assert P.correlation_matrix(const, ["a", "b"]).first().r is None
    empty = spark.createDataFrame([], "a double, b double, c double")
    assert sorted(tuple(r) for r in P.correlation_matrix(empty, ["a", "b", "c"]).collect()) == [
        ("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]


def test_histogram_and_density(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ph = silver.samples_valid(spark, root).select("ph_ph_units").toPandas()["ph_ph_units"]
    v = np.array([float(np.float32(x)) for x in ph if _num(x)], dtype=np.float64)
    v = v[~np.isnan(v)]
    hist = sorted(reports.ph_histogram(spark, root).collect())
    assert len(hist) == 50 and sum(h.rows for h in hist) == len(v)
    lo, hi = v.min(), v.max()
    bins = np.minimum(np.floor((v - lo) / (hi - lo) * 50) + 1, 50)
    assert [h.rows for h in hist] == [int((bins == b).sum()) for b in range(1, 51)]
    curve = sorted(reports.ph_density_curve(spark, root).collect())
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(lo - 3 * h, hi + 3 * h, 200)
    want = np.exp(-((grid[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert len(curve) == 200
    assert np.allclose([c.density for c in curve], want, rtol=1e-6)
    assert np.allclose([c.x for c in curve], grid, rtol=1e-9)


def _num(x):
    try:
        float(x.strip())
        return x.strip() not in ("NaN", "nan", "inf", "Infinity")
    except (AttributeError, ValueError):
        return False


def test_box_stats_linear_quartiles(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = P.box_stats(df, ["x"]).first()
    v = np.array([1, 2, 3, 4, 100], dtype=float)
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    assert (r.q1, r.median, r.q3) == (q1, med, q3)
    assert (r.whisker_low, r.whisker_high, r.beyond) == (1.0, 4.0, 1)


def test_exact_quartiles_across_many_range_partitions(spark):
    # Made-up skewed column with many repeated values, split over several range partitions.
    rng = np.random.default_rng(1)
    vals = np.round(rng.lognormal(0, 2, 20000), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "a double")
    long = P.long_values(df, ["a"])
    vc = P.value_counts_by_column(long, partitions=7)
    q = vc.groupBy("column_name").agg(*[P.disc_quantile(x).alias(f"q{i}") for i, x in enumerate((0.1, 0.5, 0.99))],
                                      P.linear_quantile(0.3).alias("lin")).first()
    want = np.quantile(vals, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert (q.q0, q.q1, q.q2) == tuple(want)
    assert math.isclose(q.lin, np.quantile(vals, 0.3), rel_tol=1e-12)
