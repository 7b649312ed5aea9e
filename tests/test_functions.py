"""Cell parsing, text tests, header normal forms and display formats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions import (
    collapse_spaces, format_count, format_money, format_pct, has_text, header_key, parse_amount,
    parse_timestamp, safe_div, strip,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_amounts(spark):
    cases = {
        " 12.5 ": 12.5, "1e3": 1000.0, "-4": -4.0, "+.5": 0.5, "5.": 5.0, "\t7 ": 7.0,
        "1,234.50": 0.0, "RM 5": 0.0, "5%": 0.0, "12d": 0.0, "12f": 0.0, "NaN": 0.0, "nan": 0.0, "": 0.0,
        "inf": 0.0, "-inf": 0.0, "0x1p3": 0.0, "1e400": 0.0, "-": 0.0, "N/A": 0.0, ".": 0.0, "1e": 0.0,
    }
    got = one_column(spark, list(cases) + [None], parse_amount)
    assert got == list(cases.values()) + [0.0]


def test_timestamps(spark):
    cases = {
        "2024-03-01 10:15:00": dt.datetime(2024, 3, 1, 10, 15),
        "2024-03-01T10:15:00.123456": dt.datetime(2024, 3, 1, 10, 15, 0, 123456),
        "2024-03-01 10:15": dt.datetime(2024, 3, 1, 10, 15),
        " 2024-03-01 ": dt.datetime(2024, 3, 1),
        "03/04/2024": dt.datetime(2024, 3, 4),
        "3/4/2024 9:05": dt.datetime(2024, 3, 4, 9, 5),
        "12/31/2024 23:59:59": dt.datetime(2024, 12, 31, 23, 59, 59),
        "2025-02-30 10:00:00": None, "2024-03-01 24:00:00": None, "31/31/2025": None,
        "2024-3-1": None, "junk": None, "": None, "2024-03-01 10:15:00Z": None,
        "2024-03-01 10:15:00.1234567": None,
    }
    got = one_column(spark, list(cases), parse_timestamp)
    assert got == list(cases.values())


def test_has_text_and_strip(spark):
    # Whitespace-only, 'nan' and NULL are blank; anything else is text.
    values = ["\tred ", " ", "nan", "NaN", "-", "0", "NO", None, "　"]
    assert one_column(spark, values, has_text) == [True, False, False, True, True, True, True, False, False]
    assert one_column(spark, values[:2], strip) == ["red", ""]


def test_header_key(spark):
    values = ["TOTAL  revenue", "Act.SmartLogistics Cost", "F&B Notes", "Margin %", "  Order No. ", "__x__"]
    assert one_column(spark, values, header_key) == [
        "total_revenue", "act_smartlogistics_cost", "fandb_notes", "margin", "order_no", "x"]


def test_collapse_spaces(spark):
    assert one_column(spark, ["  Mee  Bayu\tHouse "], collapse_spaces) == ["mee bayu house"]


@pytest.mark.parametrize("value,expected", [
    (1234.5, "MYR 1,234"), (1235.5, "MYR 1,236"), (-24.0, "MYR -24"), (0.0, "MYR 0"), (None, "MYR 0"),
])
def test_money_format(spark, value, expected):
    assert one_column(spark, [value], format_money, "double") == [expected]


def test_pct_and_count_format(spark):
    assert one_column(spark, [0.1227, 12.5, None], format_pct, "double") == ["12.27%", "1250.00%", "0.00%"]
    assert one_column(spark, [1234567], format_count, "long") == ["1,234,567"]


def test_safe_div(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1e-13), (3.0, -2.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_div("n", "d")).collect()] == [0.0, 0.0, -1.5]
