"""Boundary cases of raw-value parsing and standardization."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewatch.functions.country import standardize_country
from tidewatch.functions.parsing import flag_unparseable, null_tokens, parse_amount, parse_boolean, parse_date, parse_timestamp


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    assert one_column(spark, ["", "N/A", "NULL", " N/A", "null", "x"], null_tokens) == [None, None, None, " N/A", "null", "x"]


def test_amounts(spark):
    got = one_column(spark, ["1.005", "-1.005", "abc", "1,250.00", "$980.10", "12.5.0", "100", "+7.1", None], parse_amount)
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, None, None, None, Decimal("100.00"), Decimal("7.10"), None]


def test_unparseable_flag_ignores_blank(spark):
    df = spark.createDataFrame([(None,), ("abc",), ("5",)], "v string")
    flags = [r[0] for r in df.select(flag_unparseable(F.col("v"), parse_amount(F.col("v")))).collect()]
    assert flags == [False, True, False]


def test_timestamps(spark):
    got = one_column(spark, ["2025-02-30 11:00:00", "31/12/2025 10:00", "2025-01-01T06:14:41", "2025-01-01 06:14:41.5",
                             "2025-01-01", "2025-01-01 06:14:41\n"], parse_timestamp)
    assert got == [None, None, dt.datetime(2025, 1, 1, 6, 14, 41), dt.datetime(2025, 1, 1, 6, 14, 41, 500000), None, None]


def test_dates(spark):
    assert one_column(spark, ["2024-13-01", "2024-02-29", "3/4/2024"], lambda c: parse_date(c, us_layout=True)) == [
        None, dt.date(2024, 2, 29), dt.date(2024, 3, 4)]
    assert one_column(spark, ["3/4/2024"], parse_date) == [None]


def test_booleans(spark):
    assert one_column(spark, ["TRUE", "y", "On", "0", "no", "unknown", None], parse_boolean) == [
        True, True, True, False, False, None, None]


def test_country_standardization(spark):
    got = one_column(spark, ["usa", " U.S.A. ", "england", "United Kingdom", "north korea", "RUSSIA ", "  ", "Uae"],
                     standardize_country)
    assert got == ["US", "US", "UK", "UK", "North Korea", "Russia", "", "Uae"]
