"""Row-level operators on made-up rows, NULLs included."""

from pyspark.sql import functions as F

from hydrolake.operators import rows as O


def frame(spark):
    data = [("a", "12", "0061", "7.0", 52.0, -1.0), ("b", "x", "0061", "15", 70.0, 0.0),
            (None, None, None, None, None, None), ("c", " 3 ", "0076", "51", 50.0, 3.0)]
    return spark.createDataFrame(data, "k string, t string, code string, v string, lat double, lon double")


def test_membership_and_pattern(spark):
    df = frame(spark)
    assert [r.k for r in O.filter_membership(df, "k", ["a", "b"]).collect()] == ["a", "b"]
    assert [r.k for r in O.filter_membership(df, "k", ["a", "b"], negate=True).collect()] == ["c"]
    assert [r.k for r in O.filter_pattern(df, "t", regex="^[0-9]+$", min_len=2).collect()] == ["a"]


def test_ranges(spark):
    df = frame(spark)
    assert [r.k for r in O.filter_range(df, "t", 0, 12).collect()] == ["a", "c"]
    checked = df.withColumn("x", F.col("v").cast("double"))
    kept = O.filter_conditional_range(checked, "code", "x", {"0061": (0, 14), "0076": (-10, 50)})
    assert [r.k for r in kept.collect()] == ["a"]
    assert [r.k for r in O.filter_bbox(df, "lat", "lon", (49, 61, -9, 2)).collect()] == ["a"]


def test_projection_order_limit_and_keyed_sample(spark):
    df = frame(spark)
    assert O.project_rename(df, {"key": "k", "latitude": "lat"}).columns == ["key", "latitude"]
    top = O.limit_rows(df, 2, [F.col("k").desc_nulls_last()]).collect()
    assert [r.k for r in top] == ["c", "b"]
    ids = spark.range(2000).select(F.concat(F.lit("http://o/"), F.col("id").cast("string")).alias("id"))
    a = {r.id for r in O.sample_rows(ids, 0.1, key="id").collect()}
    b = {r.id for r in O.sample_rows(ids.repartition(7), 0.1, key="id").collect()}
    assert a == b and 100 < len(a) < 300


def test_rows_that_may_be_known_are_found_without_a_shuffle(spark, capsys):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("id "), "id")).alias("id"), F.lit(1).alias("n"))
    known = spark.createDataFrame([("id 5",), ("id 19999",), ("id 5",), ("elsewhere",)], "id string")
    found, others = (O.maybe_among(rows, known, "id", negate) for negate in (False, True))
    ids = {r.id for r in found.collect()}
    assert {"id 5", "id 19999"} <= ids and len(ids) < 10
    rest = [r.id for r in others.collect()]
    assert len(rest) + len(ids) == 20_000 and None in rest and not ids & set(rest)
    others.explain()
    assert "SortMergeJoin" not in (plan := capsys.readouterr().out) and "hashpartitioning(id" not in plan
