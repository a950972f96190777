"""Column functions against hand-checked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slaboard.functions.dates import next_cutoff, parse_dayfirst, report_label
from slaboard.functions.numbers import row_total, share_percent, share_text
from slaboard.functions.text import normalize_label, null_if_missing, to_int_or_zero

PARSE_CASES = [
    ("14.01.2024 12:00:00", dt.datetime(2024, 1, 14, 12, 0, 0)),
    ("9.1.2024 16:00", dt.datetime(2024, 1, 9, 16, 0)),
    ("01/02/2024 16:22", dt.datetime(2024, 2, 1, 16, 22)),
    ("12-02-2024 12:18", dt.datetime(2024, 2, 12, 12, 18)),
    ("05.02.2024", dt.datetime(2024, 2, 5)),
    ("2024-01-18 03:16:00", dt.datetime(2024, 1, 18, 3, 16)),
    ("  2024-01-18  ", dt.datetime(2024, 1, 18)),
    ("31.02.2024 10:00:00", None),
    ("15.13.2024", None),
    ("15.01.2024 24:00", None),
    ("15.01.2024 10:60", None),
    ("15.01.2024 10:00:60", None),
    ("15.01/2024", None),
    ("2024-1-18", None),
    ("N/A", None),
    ("", None),
    ("soon", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", PARSE_CASES)
def test_parse_dayfirst(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_dayfirst(F.col("t")).alias("d")).collect()[0].d == expected


INT_CASES = [("12.7", 12), ("-3.9", -3), (" 42 ", 42), ("1e3", 1000), ("40.0%", 0), ("N/A", 0), ("", 0),
             (None, 0), ("Infinity", 0), ("1e30", 0), (".5", 0), ("7.", 7)]


@pytest.mark.parametrize("text,expected", INT_CASES)
def test_to_int_or_zero(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_int_or_zero(F.col("t")).alias("v")).collect()[0].v == expected


def test_share_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 31), (2, 3), (1, 2), (0, 0), (5, 0), (1, 7)], "a long, b long")
    out = df.select(share_percent(F.col("a"), F.col("b")).alias("s")).select("s", share_text(F.col("s")).alias("t"))
    got = [(r.s, r.t) for r in out.collect()]
    assert got == [(3.12, "3.12%"), (40.0, "40.0%"), (33.33, "33.33%"), (None, None), (100.0, "100.0%"),
                   (12.5, "12.5%")]


def test_row_total_treats_null_as_zero(spark):
    df = spark.createDataFrame([(1, None, 2), (None, None, None)], "a long, b long, c long")
    assert [r.t for r in df.select(row_total(F.col("a"), F.col("b"), F.col("c")).alias("t")).collect()] == [3, 0]


def test_normalize_label_and_null_rule(spark):
    df = spark.createDataFrame([("\tвелмар ",), ("Гоце  Велурски ",), ("N/A",), (" ",)], "t string")
    out = df.select(normalize_label(F.col("t")).alias("n"), null_if_missing(F.col("t")).alias("m")).collect()
    assert [r.n for r in out] == ["ВЕЛМАР", "ГОЦЕ  ВЕЛУРСКИ", "N/A", ""]
    assert [r.m for r in out] == ["\tвелмар ", "Гоце  Велурски ", None, " "]


def test_cutoff_and_title(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 28, 23, 59),)], "a timestamp_ntz")
    r = df.select(next_cutoff(F.col("a")).alias("c"), report_label(F.col("a")).alias("t")).collect()[0]
    assert r.c == dt.datetime(2024, 2, 29, 16, 0) and r.t == "Lista na precki - TT 28-02-2024"


def test_strict_base64(spark):
    from slaboard.plans.mailbox import is_strict_base64

    df = spark.createDataFrame([("YWJj",), ("YW==",), ("YW",), ("YW J j",), ("abc$",), ("YQ=a",)], "t string")
    assert [r.v for r in df.select(is_strict_base64(F.col("t")).alias("v")).collect()] == [
        True, True, False, False, False, False]
