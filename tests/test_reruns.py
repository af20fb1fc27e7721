"""Empty batches, reruns and interrupted merges; all rows are made up for the tests."""

from hydrolake.functions.dates import strict_moment
from hydrolake.functions.numbers import result_clean
from hydrolake.operators.components import connected_components
from hydrolake.operators.model import fit_and_predict
from hydrolake.operators.stations import identity_groups

COLUMNS = ["id", "v"]


def test_long_chains_form_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (2000, 2000), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 2000: 2000}
    rows = [(f"C-{i:03}", f"site {j}") for i in range(40) for j in (i, i + 1)] + [("D-1", None)]
    groups = identity_groups(spark.createDataFrame(rows, "sampling_point_notation string, sampling_point_pref_label string"))
    assert {tuple(r)[1:] for r in groups.collect()} == {("C-000", 40, 41), ("D-1", 1, 0)}


def test_a_class_unseen_in_training_is_predicted(spark):
    train = spark.createDataFrame([(str(i), "Good" if i % 2 else "Poor", float(i % 2)) for i in range(20)], "k string, c string, x double")
    test = spark.createDataFrame([("a", "Fair", 1.0), ("b", None, 0.0)], "k string, c string, x double")
    assert {tuple(r) for r in fit_and_predict(train, test, ["x"], "c", "k").collect()} == {("a", "Fair", "Good"), ("b", None, "Poor")}


def test_parsing_edges(spark):
    row = spark.createDataFrame([("< 0.5", "2020-12-31 23:59:60")], "n string, t string").select(
        result_clean("n"), strict_moment("t")).first()
    assert tuple(row) == (0.5, None)
