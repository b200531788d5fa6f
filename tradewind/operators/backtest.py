"""Walk-forward strategy evaluation over every symbol's full history.

Evaluating bar ``p`` "as seen from its trailing 100-bar slice" needs no replay:
every indicator of the slice's newest row is a trailing window whose whole
dependency chain fits inside the slice, so it equals the same window over the
full history. The slice's series statistics become 100-row trailing windows.
An indicator whose warm-up exceeds the slice is null, as it would be in the
slice. So the whole backtest is one windowed pass per symbol, partitioned by
symbol and ordered by date.

Returns sum close changes over integer cents and round the percentage half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import div, r2, scaled
from tradewind.operators.indicators import Preset, indicators_long
from tradewind.operators.screening import gl_above, gl_below
from tradewind.sources.tables import BAR_COLUMNS

SLICE = 100
WALK_COLUMNS = ["sma_s", "sma_l", "sto_k", "sto_d", "gl_ratio", "gl_ratio_slow"]


def in_slices(bars: DataFrame, window: int = SLICE) -> DataFrame:
    """Adds each bar's position, its symbol's number of bars and the closes in its trailing ``window`` bars."""
    order = Window.partitionBy("quote").orderBy("date")
    return bars.select(
        *BAR_COLUMNS,
        (F.row_number().over(order) - 1).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy("quote")).alias("_n"),
        F.count("close").over(order.rowsBetween(-(window - 1), Window.currentRow)).alias("_closes"),
    )


def evaluated(indicators: DataFrame, window: int = SLICE, include_last: bool = False) -> DataFrame:
    """Positions ``window - 1`` to ``N - 2`` (the final bar too with ``include_last``) with all ``window`` closes."""
    last = F.col("_n") - (1 if include_last else 2)
    return indicators.where(
        (F.col("_pos") >= window - 1) & (F.col("_pos") <= last) & (F.col("_closes") == window)
    )


def walk_forward(bars: DataFrame, presets: list[Preset], window: int = SLICE, include_last: bool = False) -> DataFrame:
    """Each evaluated bar's indicators as seen from its own trailing ``window`` bars (see :func:`evaluated`)."""
    ind = indicators_long(
        in_slices(bars, window), presets,
        per_preset=WALK_COLUMNS, shared=["value_m"],
        whole_stats=False, stats_window=window, null_after=window,
    )
    return evaluated(ind, window, include_last)


def backtest_signal() -> F.Column:
    """Backtest rules: Entry on trend, momentum, ratio and above-average close (no
    liquidity test); else Exit on falling trend and ratio with the liquidity and
    price-band tests; else null. A test with a null operand fails."""
    t = holds
    entry = (
        t(F.col("sma_s") > F.col("sma_l")) & t(F.col("sto_k") > F.col("sto_d"))
        & t(gl_above()) & t(F.col("close") > F.col("close_avg"))
    )
    exit_ = (
        t(F.col("sma_s") < F.col("sma_l")) & t(gl_below())
        & t(F.col("value_m") >= F.col("p_value") / F.lit(1e6))
        & t(F.col("p_price_min") < F.col("close")) & t(F.col("close") < F.col("p_price_max"))
    )
    return F.when(entry, F.lit("Entry")).when(exit_, F.lit("Exit"))


def holds(c: F.Column) -> F.Column:
    """``c``, false where an operand is null."""
    return F.coalesce(c, F.lit(False))


def carry_position(signals: DataFrame) -> DataFrame:
    """Carries the last raw signal forward and numbers the evaluated bars from 1."""
    w = Window.partitionBy("preset", "quote").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return signals.select(
        "*",
        F.row_number().over(w).cast("int").alias("day"),
        F.last("raw_signal", ignorenulls=True).over(running).alias("signal"),
    )


def returns(carried: DataFrame) -> DataFrame:
    """Buy-and-hold and strategy returns since day 1, in percent, rounded half to even.

    ``strategy_pct`` sums the close changes of days whose own carried signal is
    Entry (same-bar, look-ahead by construction); ``strategy_lag1_pct`` counts a
    day when the previous day's signal is Entry. Day 1 adds 0. The changes are
    summed over integer cents, so the running sums do not depend on order.
    """
    w = Window.partitionBy("preset", "quote").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = scaled("close", 100)
    step = carried.select(
        "*",
        F.first("close").over(running).alias("_c0"),
        (cents - F.lag(cents, 1).over(w)).alias("_chg"),
        F.lag("signal", 1).over(w).alias("_prev_signal"),
    )
    chg = F.when(F.col("day") > 1, F.col("_chg")).otherwise(F.lit(0))
    same = F.sum(F.when(F.col("signal") == "Entry", chg).otherwise(F.lit(0))).over(running)
    nxt = F.sum(F.when(F.col("_prev_signal") == "Entry", chg).otherwise(F.lit(0))).over(running)
    step = step.select("*", same.alias("_same"), nxt.alias("_next"))
    return step.select(
        *carried.columns,
        _pct(F.col("close") - F.col("_c0"), F.col("_c0")).alias("hold_pct"),
        _pct(F.col("_same") / F.lit(100.0), F.col("_c0")).alias("strategy_pct"),
        _pct(F.col("_next") / F.lit(100.0), F.col("_c0")).alias("strategy_lag1_pct"),
    )


def _pct(change: F.Column, base: F.Column) -> F.Column:
    """``r2(change / base * 100)``; null when the base is 0 or null."""
    return r2(div(change, base) * F.lit(100.0))


def strategy_backtest(bars: DataFrame, presets: list[Preset]) -> DataFrame:
    wf = walk_forward(bars, presets)
    sig = wf.select("preset", "quote", "date", "close", backtest_signal().alias("raw_signal"))
    return returns(carry_position(sig)).select(
        "preset", "quote", "date", "day", "close", "raw_signal", "signal",
        "hold_pct", "strategy_pct", "strategy_lag1_pct",
    )


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """First and last evaluated date, last close and final returns per (preset, quote)."""
    agg = backtest.groupBy("preset", "quote").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max_by(F.struct("close", "hold_pct", "strategy_pct", "strategy_lag1_pct"), "date").alias("l"),
    )
    return agg.select(
        "preset", "quote", "first_date", "last_date", "n_days",
        F.col("l.close").alias("last_close"), F.col("l.hold_pct").alias("hold_pct"),
        F.col("l.strategy_pct").alias("strategy_pct"), F.col("l.strategy_lag1_pct").alias("strategy_lag1_pct"),
    )


def preset_comparison(summary: DataFrame) -> DataFrame:
    """Best preset per symbol by final strategy return (ties: smallest name) against hold."""
    w = Window.partitionBy("quote").orderBy(F.col("strategy_pct").desc_nulls_last(), F.col("preset").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy("quote"))
    ranked = summary.select("*", F.row_number().over(w).alias("_r"), n.cast("int").alias("n_presets"))
    return ranked.where(F.col("_r") == 1).select(
        "quote", F.col("preset").alias("best_preset"), "strategy_pct", "hold_pct",
        (F.col("strategy_pct") - F.col("hold_pct")).alias("excess_pct"), "n_presets",
    )


def backtest_trades(carried: DataFrame) -> DataFrame:
    """One row per position: an unbroken run of rows whose carried signal is Entry.

    A position is left at the row after its run; one still open is valued at its last row.
    """
    days = Window.partitionBy("preset", "quote").orderBy("day")
    held = F.coalesce(F.col("signal") == "Entry", F.lit(False))
    after = F.lead(F.struct("date", "close", "day")).over(days)
    rows = carried.withColumns({"_held": held, "_after": after}).withColumn(
        # rows held so far stand still outside a position, so day minus their number marks the run
        "_run", F.col("day") - F.sum(F.col("_held").cast("int")).over(days))
    runs = rows.where("_held").groupBy("preset", "quote", "_run").agg(
        F.min(F.struct("day", "date", "close")).alias("first"),
        F.max_by(F.struct("_after", "close", "day"), "day").alias("last"))
    left = F.col("last._after")
    exit_close = F.when(left.isNotNull(), left["close"]).otherwise(F.col("last.close"))
    exit_day = F.coalesce(left["day"], F.col("last.day"))
    entry = F.col("first.close")
    return runs.select(
        "preset", "quote", F.col("first.date").alias("entry_date"), left["date"].alias("exit_date"),
        (exit_day - F.col("first.day")).cast("int").alias("bars_held"), entry.alias("entry_close"),
        exit_close.alias("exit_close"), r2(div(exit_close - entry, entry) * F.lit(100.0)).alias("return_pct"))


def equity_curve(backtest: DataFrame) -> DataFrame:
    """Return over time of trading each preset on all symbols with equal stakes, in percent.

    A symbol is held on a day when its previous evaluated day's signal is Entry. Each day's
    changes are averaged over the held symbols, and over all of them for the market, and
    then added up over the preset's dates, of which there is one row each.
    """
    days = Window.partitionBy("preset", "quote").orderBy("date")
    before = F.lag("close").over(days)
    moves = backtest.select(
        "preset", "date", (div(F.col("close") - before, before) * F.lit(100.0)).alias("change"),
        holds(F.lag("signal").over(days) == "Entry").alias("held")).where(F.col("change").isNotNull())
    daily = moves.groupBy("preset", "date").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count_if("held").alias("n_held"),
        F.coalesce(F.avg(F.when(F.col("held"), F.col("change"))), F.lit(0.0)).alias("day_pct"),
        F.avg("change").alias("market_day_pct"))
    so_far = Window.partitionBy("preset").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "*", F.sum("day_pct").over(so_far).alias("equity_pct"), F.sum("market_day_pct").over(so_far).alias("market_pct"))
