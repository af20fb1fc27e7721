"""Sample and observation rules: hand-worked edge cases and conservation laws."""

import os

from pyspark.sql import functions as F

from hydrolake.operators import quality as Q
from hydrolake.plans import silver
from hydrolake.schemas import OBSERVATION_COLUMNS, SAMPLE_COLUMNS

GOOD_SAMPLE = dict(country="England", area="SITE A", waterbody_type="River", sample_date="01-02-2020",
                   ammonia_mg_l="0.1", biochemical_oxygen_demand_mg_l="1", dissolved_oxygen_mg_l="9",
                   orthophosphate_mg_l="0.2", ph_ph_units="7", temperature_cel="12", nitrogen_mg_l="3",
                   nitrate_mg_l="2", ccme_values="80", ccme_wqi="Good")


def samples(spark, changes):
    rows = [tuple({**GOOD_SAMPLE, **c}[k] for k in SAMPLE_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SAMPLE_COLUMNS))


def reasons(spark, changes):
    return [r.reject_reasons for r in Q.tagged_samples(samples(spark, changes)).collect()]


def test_sample_rules(spark):
    got = reasons(spark, [
        {"temperature_cel": "-10"}, {"temperature_cel": "60"}, {"temperature_cel": "60.1"},
        {"temperature_cel": "warm"}, {"temperature_cel": None}, {"temperature_cel": "NaN"},
        {"sample_date": "31-02-2020"}, {"sample_date": "2020-02-01"}, {"ccme_wqi": "good"},
        {"waterbody_type": " FE"}, {"ph_ph_units": "15"}, {"sample_date": None, "waterbody_type": None,
                                                          "ccme_wqi": None},
    ])
    assert got == [[], [], ["temperature"], ["temperature"], ["temperature"], ["temperature"], [],
                   ["date"], ["ccme_wqi"], ["waterbody_type"], [],
                   ["waterbody_type", "date", "ccme_wqi"]]


def test_identical_rows_one_valid_all_bad_kept(spark):
    df = samples(spark, [{}, {}, {"ccme_wqi": "bad"}, {"ccme_wqi": "bad"}, {"temperature_cel": "12.0"}])
    tagged = Q.tagged_samples(df)
    assert Q.valid_samples(tagged).count() == 2
    assert Q.failing(tagged).count() == 2


GOOD_OBS = dict(id="http://o/1", sampling_point_notation="AB-1", sampling_point_pref_label="SITE A",
                sampling_point_longitude="-1.5", sampling_point_latitude="52.1",
                sampling_point_region="R", sampling_point_area="A", sampling_point_sub_area="S",
                sampling_point_status="OPEN", sampling_point_type="T",
                phenomenon_time="2020-01-01 10:00:00", sampling_purpose="P", sample_material_type="M",
                determinand_notation="0111", determinand_pref_label="Ammonia", result="0.5", unit="mg/l")


def observations(spark, changes):
    rows = [tuple({**GOOD_OBS, **c}[k] for k in OBSERVATION_COLUMNS) + ("f.csv",) for c in changes]
    schema = ", ".join(f"{c} string" for c in OBSERVATION_COLUMNS + ["source_file"])
    return spark.createDataFrame(rows, schema)


def test_observation_rules(spark):
    cases = [
        {"id": "0"}, {"sampling_point_latitude": "n/a"}, {"determinand_notation": "0061", "result": "14"},
        {"determinand_notation": "0061", "result": "14.1"}, {"determinand_notation": "0076", "result": "50"},
        {"determinand_notation": "0076", "result": "51"},
        {"determinand_notation": "0061", "result": "No flow"},
        {"determinand_notation": "0111", "result": "No flow"},
        {"determinand_notation": None, "result": "7"}, {"determinand_notation": None, "result": "20"},
        {"sampling_point_latitude": "70"}, {"id": None}, {"id": "HTTP://O/2"},
    ]
    got = [r.reject_reasons for r in Q.tagged_observations(observations(spark, cases)).collect()]
    assert got == [["id_http"], ["coordinates"], [], ["ph_range"], [], ["temperature_range"],
                   ["ph_range"], [], [], ["ph_range"], [], ["id_http"], ["id_http"]]


def test_repeated_id_keeps_first_by_remaining_columns(spark):
    df = observations(spark, [{"result": "0.7"}, {"result": "0.5"}, {"result": None},
                              {"id": "http://o/2", "unit": None}, {"id": "http://o/2", "unit": "a"}])
    rows = {r.id: r for r in Q.valid_observations(Q.tagged_observations(df)).collect()}
    assert rows["http://o/1"].result == "0.5"
    assert rows["http://o/2"].unit == "a"


def test_counts_are_conserved(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = silver.raw_samples(spark, root).count()
    valid = silver.samples_valid(spark, root)
    rejected = silver.samples_rejected(spark, root).count()
    passing = Q.passing(silver.samples_tagged(spark, root)).count()
    assert raw == passing + rejected
    assert valid.count() == valid.distinct().count() <= passing
    obs_raw = silver.raw_observations(spark, root).count()
    ov = silver.observations_valid(spark, root)
    assert ov.select("id").distinct().count() == ov.count()
    assert obs_raw == Q.passing(silver.observations_tagged(spark, root)).count() + \
        silver.observations_rejected(spark, root).count()
    assert silver.samples_rejected(spark, root).where(F.size("reject_reasons") == 0).count() == 0


def test_observations_are_sorted_only_in_tasks_of_bounded_size(spark, monkeypatch, capsys):
    columns = ", ".join(f"{c} string" for c in OBSERVATION_COLUMNS)
    tagged = Q.tagged_observations(spark.createDataFrame([(f"http:{i}", *["1"] * (len(OBSERVATION_COLUMNS) - 1)) for i in range(60)], columns))
    Q.valid_observations(tagged).explain()
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]
    monkeypatch.setattr(Q, "ROWS_PER_TASK", 3)
    assert Q.spread(tagged, ["id"], 60).rdd.getNumPartitions() == 20
    # Also with fewer tasks than the session has shuffle partitions, which would be merged by their packed size.
    assert Q.spread(tagged, ["id"], 20).rdd.getNumPartitions() == 7
    assert Q.valid_observations(tagged).count() == 60
