"""The daily screen: snapshot indicators, newest bar, eligibility, conditions and signals.

A screen looks at each symbol's newest bar under each preset, as of a run date.
Everything before the final filter is a window over the symbol's 101-bar
snapshot, so the only data-sized shuffle is the one by symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbering import number_in_order
from tradewind.operators.bars import trailing_bars
from tradewind.operators.indicators import Preset, indicators_long
from tradewind.sources.tables import BAR_COLUMNS, INDICATOR_COLUMNS

SNAPSHOT_BARS = 101
MIN_SCREEN_BARS = 21


def greatest_date(bars: DataFrame, column: str = "date") -> dt.date | None:
    """The greatest date of a table: a one-value aggregate (only ``column`` is read)."""
    return bars.agg(F.max(column)).first()[0]


def snapshot_indicators(
    bars: DataFrame, presets: list[Preset], as_of: dt.date | None = None, n: int = SNAPSHOT_BARS
) -> DataFrame:
    """All indicators over each symbol's ``n``-bar snapshot as of ``as_of``, per preset."""
    snap = trailing_bars(bars, as_of, n)
    return indicators_long(snap.select(*BAR_COLUMNS, "day"), presets)


def indicator_frame_columns() -> list[str]:
    return ["preset", "quote", "date", "day", *BAR_COLUMNS[2:], *INDICATOR_COLUMNS]


def gl_above(gl: Column | str = "gl_ratio", slow: Column | str = "gl_ratio_slow") -> Column:
    """``gl_ratio > gl_ratio_slow`` judged on exact hundredths: 3 * r against the sum of 3."""
    return _gl_cmp(gl, slow) > 0


def gl_below(gl: Column | str = "gl_ratio", slow: Column | str = "gl_ratio_slow") -> Column:
    return _gl_cmp(gl, slow) < 0


def gl_at_or_above(gl: Column | str = "gl_ratio", slow: Column | str = "gl_ratio_slow") -> Column:
    return _gl_cmp(gl, slow) >= 0


def _gl_cmp(gl: Column | str, slow: Column | str) -> Column:
    gl = F.col(gl) if isinstance(gl, str) else gl
    slow = F.col(slow) if isinstance(slow, str) else slow
    # gl_ratio_slow is (sum of three hundredths) / 300, so * 300 recovers the exact sum
    return F.lit(3) * F.rint(gl * F.lit(100.0)).cast("long") - F.rint(slow * F.lit(300.0)).cast("long")


def _t(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def entry_conditions() -> list[Column]:
    return [
        _t(F.col("sma_s") > F.col("sma_l")),
        _t(F.col("sto_k") > F.col("sto_d")),
        _t(gl_above()),
        _t(F.col("volume_break_h") >= F.col("prev_volume_break_h")),
    ]


def exit_conditions() -> list[Column]:
    return [_t(F.col("sma_s") < F.col("sma_l")), _t(gl_below())]


def _all(cs: list[Column]) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out & c
    return out


def _count(cs: list[Column]) -> Column:
    out = cs[0].cast("int")
    for c in cs[1:]:
        out = out + c.cast("int")
    return out


def with_conditions(latest: DataFrame) -> DataFrame:
    """Adds ``entry_ok``, ``exit_ok`` and ``buy_score`` (entries met minus exits met)."""
    ent, ex = entry_conditions(), exit_conditions()
    return latest.select(
        "*",
        _all(ent).alias("entry_ok"),
        _all(ex).alias("exit_ok"),
        (_count(ent) - _count(ex)).cast("int").alias("buy_score"),
    )


def eligible() -> Column:
    """Liquidity, strict price band and above-average close, each false on a null."""
    return (
        _t(F.col("value_m") >= F.col("p_value") / F.lit(1e6))
        & _t(F.col("p_price_min") < F.col("close"))
        & _t(F.col("close") < F.col("p_price_max"))
        & _t(F.col("close") > F.col("close_avg"))
    )


def latest_rows(ind: DataFrame, n: int = SNAPSHOT_BARS) -> DataFrame:
    """The newest snapshot row per (preset, quote): the one numbered ``day = n - 1``."""
    return ind.where(F.col("day") == F.lit(n - 1))


def screen_rows(ind: DataFrame, rec_date: Column, n: int = SNAPSHOT_BARS) -> DataFrame:
    """Screen results from a long indicator frame: eligible newest rows with signals."""
    return screen_latest(latest_rows(ind, n), rec_date)


def screen_latest(latest: DataFrame, rec_date: Column) -> DataFrame:
    """Screen results from newest snapshot rows (one per preset and quote)."""
    latest = latest.where(F.col("n_bars") >= MIN_SCREEN_BARS)
    scored = with_conditions(latest.where(eligible()))
    signal = F.when(F.col("entry_ok"), F.lit("Entry")).when(F.col("exit_ok"), F.lit("Exit"))
    return scored.select(
        rec_date.alias("rec_date"), "preset", "quote", "date", *BAR_COLUMNS[2:], *INDICATOR_COLUMNS,
        "buy_score", signal.alias("signal"),
    )


def short_history(ind: DataFrame, n: int = SNAPSHOT_BARS) -> DataFrame:
    """(preset, quote) pairs the screen rejects for having fewer than 21 snapshot bars."""
    return latest_rows(ind, n).where(F.col("n_bars") < MIN_SCREEN_BARS).select(
        "preset", "quote", "n_bars", F.lit("fewer than 21 bars").alias("reason")
    )


def rank_order() -> list[Column]:
    """Publishing order: Entry, Exit, no signal; preset; value, ratio and score descending."""
    signal_rank = F.when(F.col("signal") == "Entry", 0).when(F.col("signal") == "Exit", 1).otherwise(2)
    return [
        signal_rank.asc(), F.col("preset").asc(),
        F.col("value_m").desc_nulls_last(), F.col("gl_ratio").desc_nulls_last(),
        F.col("buy_score").desc_nulls_last(), F.col("quote").asc(),
    ]


def rank_signals(screen: DataFrame) -> DataFrame:
    """Numbers each run's screen rows in publishing order (``seq`` from 1)."""
    return number_in_order(screen, "rec_date", rank_order())
