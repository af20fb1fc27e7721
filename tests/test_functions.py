"""Scalar parsing functions on made-up raw texts, including odd ones."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from hydrolake.functions import (
    censor_sign, is_decimal, md5_fraction, result_clean, strict_dmy_date, strict_moment, to_double,
    to_float, unsigned_value, year_from_text,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_result_clean_examples(spark):
    df = one_col(spark, ["<0.5", " >100 ", "1<2", "<=5", "No flow/discharge at sampling point", None, "", "  7.25"])
    got = [r[0] for r in df.select(result_clean("s")).collect()]
    assert got == [0.5, 100.0, 12.0, None, None, None, None, 7.25]


def test_censor_sign(spark):
    df = one_col(spark, ["<0.5", " >100 ", "1<2", None, "5"])
    assert [r[0] for r in df.select(censor_sign("s")).collect()] == ["<", ">", None, None, None]


def test_lenient_float_accepts_only_plain_decimals(spark):
    values = [" 1.5 ", "1d", "NaN", "Infinity", "1e3", "1.", ".5", ".", "NA", "null", "n/a", "+1", "1-2", "0x1p3"]
    rows = one_col(spark, values).select(to_float("s"), is_decimal("s")).collect()
    floats = [r[0] for r in rows]
    assert floats[0] == 1.5 and floats[1] is None and floats[2] != floats[2]
    assert floats[3:] == [None, 1000.0, 1.0, 0.5, None, None, None, None, 1.0, None, None]
    assert [r[1] for r in rows] == [True, False, False, False, True, True, True, False, False, False,
                                    False, True, False, False]


def test_float_rounds_to_32_bits(spark):
    v = spark.createDataFrame([("0.1",)], "s string").select(to_float("s").alias("f"), to_double("s").alias("d")).first()
    assert v.d == 0.1 and v.f != 0.1 and abs(v.f - 0.1) < 1e-8


def test_unsigned_value_drops_one_leading_sign(spark):
    got = [r[0] for r in one_col(spark, ["<0.5", ">>3", " >7 ", "x"]).select(unsigned_value("s")).collect()]
    assert got == [0.5, None, 7.0, None]


def test_strict_dates(spark):
    df = one_col(spark, ["31-02-2020", "29-02-2020", "2020-02-01", "1/5/13", " 01-01-2020", None])
    got = [r[0] for r in df.select(strict_dmy_date("s")).collect()]
    assert got == [None, dt.date(2020, 2, 29), None, None, None, None]


def test_strict_moments(spark):
    df = one_col(spark, ["2020-02-30 10:00:00", "2020-02-28 10:00:00", "2020-02-28T10:00:00",
                         "2020-02-28 24:00:00", "2020-03-29 01:30:00", "2091-01-01 00:00:00"])
    got = [r[0] for r in df.select(strict_moment("s")).collect()]
    assert got == [None, dt.datetime(2020, 2, 28, 10), None, None, dt.datetime(2020, 3, 29, 1, 30),
                   dt.datetime(2091, 1, 1)]


def test_year_from_text(spark):
    df = one_col(spark, ["31-02-2020", "2020-02-01", "1/5/13", None])
    assert [r[0] for r in df.select(year_from_text("s", 7)).collect()] == [2020, None, None, None]


def test_md5_fraction_matches_python(spark):
    ids = ["http://x/1", "http://x/2", "é"]
    got = [r[0] for r in one_col(spark, ids).select(md5_fraction("s")).collect()]
    want = [int(hashlib.md5(i.encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == want
