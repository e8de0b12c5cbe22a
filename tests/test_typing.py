"""Lenient typing of raw text: integers, decimals, dates, times, booleans and keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import typing as T


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int_accepts_float_and_exponent_text(spark):
    got = _one(spark, T.to_int, ["700.0", "1e2", "2.5", "-2.5", "abc", "", None, "1,250"])
    assert got == [700, 100, 3, -3, None, None, None, None]


def test_to_decimal_rejects_junk(spark):
    got = _one(spark, lambda c: T.to_decimal(c, 12, 2), ["1234.56", "1e2", "abc", "", "1,250.00"])
    assert got == [Decimal("1234.56"), Decimal("100.00"), None, None, None]


def test_to_date_accepts_slashes_and_trailing_time(spark):
    got = _one(spark, T.to_date, ["1985/07/09", "2024-02-30", "31/12/2025 08:00", "2024-03-01 10:00:00", "1985", None])
    assert got == [dt.date(1985, 7, 9), None, None, dt.date(2024, 3, 1), None, None]


def test_to_ts_shapes(spark):
    got = _one(spark, T.to_ts, ["2024-03-01 10:11:12", "2024-03-01", "2024-02-30 01:00:00", "31/12/2025 08:00"])
    assert got == [dt.datetime(2024, 3, 1, 10, 11, 12), dt.datetime(2024, 3, 1), None, None]


def test_booleans_two_and_three_state(spark):
    vals = ["true", "True", "FALSE", "yes", "1", "n/a", None]
    assert _one(spark, T.to_bool, vals) == [True, True, False, False, False, False, None]
    assert _one(spark, T.to_bool3, vals) == [True, True, False, None, None, None, None]


def test_key_trims_and_blanks(spark):
    assert _one(spark, T.key, [" CU1", "CU1 ", "", "  ", None]) == ["CU1", "CU1", None, None, None]


def test_first_reason_skips_null_predicates(spark):
    df = spark.createDataFrame([(None, 5), (1, None), (1, 900), (1, 500)], "a int, s int")
    rules = [("null_a", F.col("a").isNull()), ("out_of_range", ~F.col("s").between(300, 850))]
    got = [r[0] for r in df.select(T.first_reason(rules)).collect()]
    assert got == ["null_a", None, "out_of_range", None]
