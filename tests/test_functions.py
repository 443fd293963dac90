"""Column functions against plain-Python versions, with odd inputs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from roadsift.functions.columns import (
    accident_date,
    accident_timestamp,
    hour_of_day,
    is_well_formed_key,
    keyed_uniform,
    normalise_code_text,
    severity_label,
)
from roadsift.functions.text import normalise_make, normalise_make_text


def _py_uniform(seed, *keys):
    text = ":".join([str(seed)] + [str(k) for k in keys])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def test_keyed_uniform_matches_md5_rule(spark):
    rows = [("201901BS00012345", 2, 1), ("201901E100000107", 1, 7), ("A", 0, 0)]
    df = spark.createDataFrame(rows, "k string, v int, c int")
    got = df.select(keyed_uniform(0, "k", "v", "c").alias("u")).collect()
    assert [r.u for r in got] == [_py_uniform(0, *r) for r in rows]
    assert all(0.0 <= r.u < 1.0 for r in got)


def test_keyed_uniform_survives_repartitioning(spark):
    df = spark.range(500).selectExpr("cast(id as string) as k")
    a = {r.k: r.u for r in df.select("k", keyed_uniform(7, "k").alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(13).select("k", keyed_uniform(7, "k").alias("u"))
         .collect()}
    assert a == b


def test_severity_label_is_simultaneous(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "s int")
    assert [r.l for r in df.select(severity_label("s").alias("l")).collect()] == \
        [0, 1, 1, 4, None]


def test_dates_in_both_layouts_and_invalid(spark):
    values = ["07/03/2019", " 2019-03-07 ", "31/02/2019", "7/3/2019", "2019/03/07", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r.x for r in df.select(accident_date("d").alias("x")).collect()]
    assert got == [dt.date(2019, 3, 7), dt.date(2019, 3, 7), None, None, None, None, None]


def test_hours_and_timestamps(spark):
    rows = [("17:25",), ("7:05",), ("24:00",), ("12:60",), ("1230",), (None,), (" 7:05",)]
    df = spark.createDataFrame(rows, "t string").withColumn("d", F.lit(dt.date(2019, 3, 7)))
    got = df.select(hour_of_day("t").alias("h"),
                    accident_timestamp(F.col("d"), "t").alias("ts")).collect()
    assert [r.h for r in got] == [17, 7, None, None, None, None, None]
    assert got[0].ts == dt.datetime(2019, 3, 7, 17, 25)
    assert got[1].ts == dt.datetime(2019, 3, 7, 7, 5)
    assert got[2].ts is None


def test_key_layout(spark):
    keys = ["201901BS00012345", "2019010000012345", "201901bs00012345", " 201901BS0001234",
            "201901BS000123456", "2019E1BS00012345", "201901E100000107"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.ok for r in df.select(is_well_formed_key("k").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, True]


def test_authority_normalisation(spark):
    df = spark.createDataFrame([(" h1234 ",), ("H1234",), ("\th1234",), (None,)], "a string")
    got = [r.n for r in df.select(normalise_code_text("a").alias("n")).collect()]
    assert got == ["H1234", "H1234", "H1234", None]


def test_make_normalisation_matches_python(spark):
    # Made-up maker names with decomposed accents, odd spacing and case.
    raw = ["  zo\u0308llner ", "ZÖLLNER", "Halvorsen   Motors", "halvorsen motors", "Éclat",
           "Eclat", "straße", "   ", None]
    df = spark.createDataFrame([(v,) for v in raw], "m string")
    got = [r.k for r in df.select(normalise_make("m").alias("k")).collect()]
    assert got == [normalise_make_text(v) for v in raw]
    assert got[0] == got[1] == "ZÖLLNER"
    assert got[2] == got[3] == "HALVORSEN MOTORS"
    assert got[4] != got[5]
    assert got[6] == "STRASSE"
    assert got[7] is None and got[8] is None
