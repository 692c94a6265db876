"""Column functions on hand-written edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from launchbay.config import SENTINEL
from launchbay.functions import (
    bool_label, label_to_bool, parse_date_text, period_key,
    restore_null, strip_unicode,
)
from launchbay.operators.transform import load_reason, stored_name


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_date_text(spark):
    cases = {
        "2012-12-01T00:00:00.000Z": dt.datetime(2012, 12, 1),
        "2024-01-12T05:30:25+03:00": dt.datetime(2024, 1, 12, 5, 30, 25),
        "2022-12-09": dt.datetime(2022, 12, 9),
        "2023-05-03 14:03:26": dt.datetime(2023, 5, 3, 14, 3, 26),
        "2024-02-29T21:54:07.123456Z": dt.datetime(2024, 2, 29, 21, 54, 7, 123456),
        "2023-02-30T21:31:45.000Z": None,
        "2023-01-01T24:00:00Z": None,
        "2023-01-01T23:59:60Z": None,
        "TBD": None,
        SENTINEL: None,
        "2023-01-01T10:00:00Z\n": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_date_text, text) == want, text


def test_date_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, parse_date_text, "2012-12-01T00:00:00.000Z") == dt.datetime(2012, 12, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strip_unicode(spark):
    assert _one(spark, strip_unicode, " \t 2020　\n") == "2020"


def test_labels_round_trip(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    back = df.select(label_to_bool(bool_label(F.col("b"))).alias("b")).collect()
    assert [r["b"] for r in back] == [True, False, None]
    for text in ["TRUE", "yes", "1", SENTINEL, None]:
        assert _one(spark, label_to_bool, text) is None
    assert _one(spark, restore_null, SENTINEL) is None
    assert _one(spark, restore_null, "") == ""


def test_period_key(spark):
    df = spark.createDataFrame([(2020, 3), (2020, 12), (2020, 13), (2020, 0), (2020, None), (None, 5)],
                               "y int, m int")
    got = [r[0] for r in df.select(period_key(F.col("y"), F.col("m"))).collect()]
    assert got == ["2020-03", "2020-12", "2020-13", "2020-00", "2020-", None]


def test_names_and_reasons(spark):
    rows = [("a" * 255,), ("a" * 256,), ("a" * 255 + "   ",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    got = df.select(stored_name(F.col("n")).alias("s"),
                    load_reason(F.lit(None).cast("string"), F.col("n")).alias("r")).collect()
    assert [len(r["s"]) if r["s"] else None for r in got] == [255, 256, 255, None]
    assert [r["r"] for r in got] == [None, "name_too_long", None, None]
    bad = spark.createDataFrame([("TBD",), (SENTINEL,), (None,)], "d string")
    reasons = [r[0] for r in bad.select(load_reason(F.col("d"), F.lit("x"))).collect()]
    assert reasons == ["bad_date", None, None]
