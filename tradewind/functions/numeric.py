"""Numeric column helpers: half-even rounding, guarded rolling frames, exact cents.

Rounding feeds later comparisons (a rounded short average against a rounded
long one), so every rounding here is half to even on the value as computed:
``rint(x * 10^N) / 10^N``. Prices with at most two decimals become exact
integer cents with :func:`scaled`, so sums of them do not depend on order.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, as ``rint(x * 10^N) / 10^N``."""
    scale = float(10**places)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def r1(x: Column | str) -> Column:
    return rnd(x, 1)


def r2(x: Column | str) -> Column:
    return rnd(x, 2)


def div(a: Column | str, b: Column | str) -> Column:
    """Division that yields null for a zero or null divisor."""
    return F.try_divide(col_(a), col_(b))


def frame(order_window: WindowSpec, n: int) -> WindowSpec:
    """The ``n`` latest rows up to and including the current one."""
    return order_window.rowsBetween(-(n - 1), Window.currentRow)


def roll(fn: str, x: Column | str, n: int, order_window: WindowSpec) -> Column:
    """``fn`` of ``x`` over the ``n`` latest rows; null unless all ``n`` exist and are non-null."""
    w = frame(order_window, n)
    x = col_(x)
    agg = {"avg": F.avg, "min": F.min, "max": F.max, "sum": F.sum}[fn]
    return F.when(F.count(x).over(w) == F.lit(n), agg(x).over(w))


def scaled(x: Column | str, scale: int) -> Column:
    """A value with at most log10(scale) decimals as an exact integer count of 1/scale units."""
    return F.rint(col_(x) * F.lit(float(scale))).cast("long")


def nan_to_null(x: Column | str) -> Column:
    x = col_(x)
    return F.when(~F.isnan(x), x)
