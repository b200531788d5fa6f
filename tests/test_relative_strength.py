"""Symbols against the market index: a case worked out by hand, and stored tables against a plain search."""

import bisect
import datetime as dt

import pytest

from tradewind.operators.bars import clean_bars
from tradewind.operators.relative_strength import relative_strength

BARS = "quote string, date date, close double"
INDEX = "date date, pct_3m double, pct_6m double, pct_ytd double"


def months_before(day, n):
    month = day.year * 12 + day.month - 1 - n
    for last in range(day.day, 0, -1):
        try:
            return dt.date(month // 12, month % 12 + 1, last)
        except ValueError:
            continue


def test_bases_are_the_latest_bars_up_to_each_start(spark):
    day = dt.date(2024, 5, 31)
    bars = [("A", dt.date(2023, 11, 30), 50.0), ("A", dt.date(2023, 12, 29), 80.0), ("A", dt.date(2024, 2, 29), 100.0),
            ("A", dt.date(2024, 3, 1), 1.0), ("A", day, 110.0),
            ("B", dt.date(2023, 12, 31), 0.0), ("B", dt.date(2024, 2, 1), None), ("B", day, 5.0),
            ("C", day, None), ("D", dt.date(2024, 5, 30), 7.0)]
    index = [(day, 4.0, 5.0, 6.5), (day, 4.0, 5.0, 6.5), (dt.date(2024, 5, 30), 1.0, 1.0, 1.0), (dt.date(2024, 5, 30), 2.0, 1.0, 1.0)]
    found = relative_strength(spark.createDataFrame(bars, BARS), spark.createDataFrame(index, INDEX))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("A", 110.0, 10.0, 120.0, 37.5, 6.0, 115.0, 31.0),
        ("B", 5.0, None, None, None, None, None, None),
        ("C", None, None, None, None, None, None, None)]
    assert relative_strength(spark.createDataFrame([], BARS), spark.createDataFrame(index, INDEX)).count() == 0
