"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinspark.functions.numeric import rounded_percentage, rounded_ratio
from clinspark.functions.text import tokenize, trimmed_code
from clinspark.functions.times import (age_at_death, length_of_stay, parse_extract_time,
                                       parse_line_time, parse_message_time)
from clinspark.functions.types import cast_text, guessed_type, value_type_flags
from clinspark.operators.vitals import alert_label


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_extract_time_is_strict(spark):
    values = ["1/2/2101 3:04", "12/25/2101 23:59", "01/02/2101 03:04", "2/30/2101 1:00", "1/2/2101 3:4",
              "1/2/2101 3:04:05", "2101-01-02 03:04:00", " 1/2/2101 3:04", "1/2/2101", "N/A", "", None,
              "13/1/2101 1:00", "1/2/21011 3:04"]
    got = [r[0] for r in _one_col(spark, values).select(parse_extract_time("v")).collect()]
    assert got[0] == dt.datetime(2101, 1, 2, 3, 4)
    assert got[1] == dt.datetime(2101, 12, 25, 23, 59)
    assert got[2] == dt.datetime(2101, 1, 2, 3, 4)
    assert got[3:] == [None] * (len(values) - 3)


def test_line_time_accepts_one_digit_minute(spark):
    got = [r[0] for r in _one_col(spark, ["1/2/2101 3:4", "1/2/2101 3:004"]).select(parse_line_time("v")).collect()]
    assert got == [dt.datetime(2101, 1, 2, 3, 4), None]


def test_message_time(spark):
    got = [r[0] for r in _one_col(spark, ["2101-01-08 01:07:00", "2101-01-08T01:07:00", "2101-1-8 01:07:00"])
           .select(parse_message_time("v")).collect()]
    assert got == [dt.datetime(2101, 1, 8, 1, 7), None, None]


def test_parsing_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        secs = _one_col(spark, ["1/1/1970 0:00"]).select(F.unix_seconds(parse_extract_time("v"))).first()[0]
        stay = (spark.createDataFrame([("1/1/2101 23:59", "1/2/2101 0:01"), ("1/1/2101 0:01", "1/1/2101 23:59"),
                                       ("1/2/2101 0:01", "1/1/2101 23:59")], "a string, b string")
                .select(length_of_stay(parse_extract_time("a"), parse_extract_time("b"))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == 0
    assert [r[0] for r in stay] == [1, 0, -1]


def test_age_at_death_floors_whole_days(spark):
    df = spark.createDataFrame([("1/1/2101 0:00", "1/1/2102 0:00"), ("1/1/2101 0:01", "1/2/2101 0:00"),
                                ("1/1/2101 0:01", "1/1/2101 0:00")], "a string, b string")
    got = [r[0] for r in df.select(age_at_death(parse_extract_time("a"), parse_extract_time("b"))).collect()]
    assert got[0] == 365 / 365.2425
    assert got[1] == 0.0
    assert got[2] == -1 / 365.2425


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (1, 0), (None, 2), (5, 1000)],
                               "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None, 0.01]
    pct = [r[0] for r in df.select(rounded_percentage("n", "d")).collect()]
    assert pct[:4] == [100.5, -100.5, 33.33, 66.67]


def test_rounding_scaled_decimals(spark):
    df = spark.createDataFrame([("3.9825", 2), ("0.0050", 1)], "s string, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("s").cast("decimal(20,4)"), "n", scale=4)).collect()]
    assert got == [1.99, 0.01]


def test_tokenize_keeps_case_punctuation_and_other_blanks(spark):
    df = _one_col(spark, ["a A a,  a", "\tx\fy\r\nz ", "", None, "v\u000bw nb sp"])
    got = [r[0] for r in df.select(tokenize("v")).collect()]
    assert got[0] == ["a", "A", "a,", "a"]
    assert got[1] == ["x", "y", "z"]
    assert got[2] == []
    assert got[3] is None
    assert got[4] == ["v\u000bw", "nb sp"]


def test_trimmed_code(spark):
    got = [r[0] for r in _one_col(spark, [" 4019", "V3001 ", "   ", None]).select(trimmed_code("v")).collect()]
    assert got == ["4019", "V3001", None, None]


def test_type_flags_first_matching_type_wins(spark):
    groups = {"g1": ["1", "250"], "g2": ["V3001", "4019"], "g3": ["2101-1-5", "x"], "g4": ["2/30/2101"],
              "g5": ["1.5e3", "abc"], "g6": ["YES"], "g7": [" 12 "], "g8": ["12/25/2101"], "g9": ["1/2/2101 0:00"]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v string").withColumn("f", value_type_flags("v"))
    agg = df.groupBy("g").agg(guessed_type(F.bool_or("f.is_date"), F.bool_or("f.is_boolean"),
                                           F.bool_or("f.is_integer"), F.bool_or("f.is_real")).alias("t"))
    got = {r["g"]: r["t"] for r in agg.collect()}
    assert got == {"g1": "BOOLEAN", "g2": "INTEGER", "g3": "DATE", "g4": "TEXT", "g5": "REAL",
                   "g6": "BOOLEAN", "g7": "INTEGER", "g8": "DATE", "g9": "TEXT"}


def test_cast_text(spark):
    df = _one_col(spark, [" 12 ", "x", "2101-01-05", "25/12/2101", "Yes", "1.5"])
    row = df.select(cast_text("v", "INTEGER").alias("i"), cast_text("v", "DATE").alias("d"),
                    cast_text("v", "BOOLEAN").alias("b"), cast_text("v", "REAL").alias("r")).collect()
    assert [r["i"] for r in row] == [12, None, None, None, None, None]
    assert [r["d"] for r in row][2:4] == [dt.date(2101, 1, 5), dt.date(2101, 12, 25)]
    assert [r["b"] for r in row][4] is True
    assert [r["r"] for r in row][5] == 1.5


def test_alert_labels_limits_nan_and_null(spark):
    nan = float("nan")
    rows = [(220045, 39.9), (220045, 40.0), (220045, 120.0), (220045, 120.1), (220179, 89.0), (220179, 180.0),
            (220179, 181.0), (220045, nan), (220045, None), (None, 10.0), (1, 500.0)]
    df = spark.createDataFrame(rows, "itemid int, valuenum double")
    got = [r[0] for r in df.select(alert_label()).collect()]
    assert got == ["Heart Rate Alert", "OK", "OK", "Heart Rate Alert", "Systolic BP Alert", "OK",
                   "Systolic BP Alert", "OK", "OK", "OK", "OK"]


def test_floor_and_ceil_division_are_exact(spark):
    from clinspark.functions.numeric import ceil_div, floor_div
    big = 4_100_000_000_000_000
    rows = [(7, 2), (-7, 2), (6, 3), (-6, 3), (big + 1, 3_600_000_000), (big, 3_600_000_000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [(r[0], r[1]) for r in df.select(floor_div("a", "b"), ceil_div("a", "b")).collect()]
    assert got == [(a // b, -((-a) // b)) for a, b in rows]


def test_durations_keep_fractions_of_a_second(spark):
    from clinspark.functions.times import seconds_between, whole_days_between
    df = spark.createDataFrame([(dt.datetime(2101, 1, 1, 0, 0, 0), dt.datetime(2101, 1, 2, 0, 0, 0, 500000)),
                                (dt.datetime(2101, 1, 2, 0, 0, 0, 1), dt.datetime(2101, 1, 1))],
                               "a timestamp, b timestamp")
    got = df.select(seconds_between("a", "b"), whole_days_between("a", "b")).collect()
    assert [tuple(r) for r in got] == [(86400.5, 1), (-86400.000001, -2)]
