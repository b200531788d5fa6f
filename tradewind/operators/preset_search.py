"""Backtest of every mix of the presets' settings.

A setting takes its moving averages and price limits from one preset, its channel from a
second and its stochastic from a third, so n presets give n³ settings. Each preset's trend, ratio and
stochastic conditions are windowed once, n times in all. The mixes then only
combine these flags, and each bar passes on just the settings whose signal changes there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import div, r2, scaled
from tradewind.operators.backtest import SLICE, evaluated, holds, in_slices
from tradewind.operators.indicators import Preset, indicator_frame_wide
from tradewind.operators.screening import gl_above, gl_below

ENTRY, EXIT = 1, -1
FLAGS = ["up", "down", "above", "below", "rising"]


def _flags(presets: list[Preset], window: int) -> list[Column]:
    """One array for each kind of condition, with an element for each preset.

    An indicator that needs more bars than the slice has is missing there, and its tests fail.
    """

    def all_presets(test, *warm: str) -> Column:
        return F.array(*[
            holds(test(i, p)) if max(p.warmup()[w] for w in warm) <= window else F.lit(False) for i, p in enumerate(presets)])

    def falling(i: int, p: Preset) -> Column:
        price = (F.lit(p.price_min) < F.col("close")) & (F.col("close") < F.lit(p.price_max))
        return (F.col(f"sma_s__{i}") < F.col(f"sma_l__{i}")) & (F.col("value_m") >= F.lit(p.value / 1e6)) & price

    return [
        all_presets(lambda i, p: F.col(f"sma_s__{i}") > F.col(f"sma_l__{i}"), "sma_s", "sma_l").alias("up"),
        all_presets(falling, "sma_s", "sma_l").alias("down"),
        all_presets(lambda i, p: gl_above(f"gl_ratio__{i}", f"gl_ratio_slow__{i}") & (F.col("close") > F.col("close_avg")),
                    "gl_ratio_slow").alias("above"),
        all_presets(lambda i, p: gl_below(f"gl_ratio__{i}", f"gl_ratio_slow__{i}"), "gl_ratio_slow").alias("below"),
        all_presets(lambda i, p: F.col(f"sto_k__{i}") > F.col(f"sto_d__{i}"), "sto_k", "sto_d").alias("rising"),
    ]


def _signal(row: Column, setting: Column, n: int) -> Column:
    """The backtest signal of a setting, numbered ``(sma * n + breakout) * n + sto``, from a row's flags."""
    sma, breakout = F.floor(setting / (n * n)).cast("int"), (F.floor(setting / n) % n).cast("int")
    entry = F.get(row["up"], sma) & F.get(row["above"], breakout) & F.get(row["rising"], setting % n)
    return F.when(entry, ENTRY).when(F.get(row["down"], sma) & F.get(row["below"], breakout), EXIT).otherwise(0)


def setting_names(presets: list[Preset]) -> list[Column]:
    """The presets that a setting takes its moving averages, channel and stochastic from."""
    n = len(presets)
    names = F.array(*[F.lit(p.preset) for p in presets])
    places = {"sma_preset": F.floor(F.col("setting") / (n * n)), "breakout_preset": F.floor(F.col("setting") / n) % n,
              "sto_preset": F.col("setting") % n}
    return [F.get(names, place.cast("int")).alias(name) for name, place in places.items()]


def signal_changes(bars: DataFrame, presets: list[Preset], window: int = SLICE) -> DataFrame:
    """(quote, setting, _pos, signal, cents, c0, c1): a symbol's evaluated bars at which a setting's signal changes.

    The first evaluated bar has a row for every setting. ``c0`` and ``c1`` are the first and
    last evaluated close.
    """
    n = len(presets)
    wide = evaluated(indicator_frame_wide(in_slices(bars, window), presets, whole_stats=False, stats_window=window), window)
    days = Window.partitionBy("quote").orderBy("_pos")
    whole = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = wide.select("quote", "_pos", "close", *_flags(presets, window)).select(
        "quote", "_pos", scaled("close", 100).alias("cents"), F.struct(*FLAGS).alias("_now"),
        F.lag(F.struct(*FLAGS)).over(days).alias("_before"),
        F.first("close").over(whole).alias("c0"), F.last("close").over(whole).alias("c1"))
    settings = F.sequence(F.lit(0), F.lit(n**3 - 1))
    signals = F.transform(settings, lambda s: F.struct(
        s.alias("setting"), _signal(F.col("_now"), s, n).alias("signal"), _signal(F.col("_before"), s, n).alias("before")))
    changed = F.filter(signals, lambda x: F.col("_before").isNull() | ((x["signal"] != 0) & (x["signal"] != x["before"])))
    return flagged.select("quote", "_pos", "cents", "c0", "c1", F.inline(changed)).drop("before")


def search_presets(bars: DataFrame, presets: list[Preset]) -> DataFrame:
    """Mean returns of every setting over all symbols, in percent, against holding.

    A position earns the closes from its entry bar to its exit bar, or to the last
    evaluated one. Symbols whose first evaluated close is 0 are left out.
    """
    n = len(presets)
    if not n:
        raise ValueError("no presets to search")
    changes = signal_changes(bars, presets)
    order = Window.partitionBy("quote", "setting").orderBy("_pos")
    # the first row may carry no signal; a missing one counts like an exit
    held = F.coalesce(F.lag("signal").over(order) == ENTRY, F.lit(False))
    gain = F.when((F.col("signal") == ENTRY) & ~held, -F.col("cents")).when((F.col("signal") == EXIT) & held, F.col("cents"))
    sums = changes.withColumn("_gain", gain).groupBy("quote", "setting", "c0", "c1").agg(
        F.coalesce(F.sum("_gain"), F.lit(0)).alias("gain"), F.max_by("signal", "_pos").alias("last"))
    earned = F.col("gain") + F.when(F.col("last") == ENTRY, scaled("c1", 100)).otherwise(F.lit(0))

    def percent(change: Column) -> Column:
        return r2(div(change, F.col("c0")) * F.lit(100.0))

    returns = sums.select("setting", percent(earned / F.lit(100.0)).alias("strategy"), percent(F.col("c1") - F.col("c0")).alias("hold"))
    means = returns.where(F.col("strategy").isNotNull() & F.col("hold").isNotNull()).groupBy("setting").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.avg("strategy").alias("mean_strategy_pct"), F.avg("hold").alias("mean_hold_pct"),
        F.avg((F.col("strategy") > F.col("hold")).cast("double")).alias("beat_share"))
    return means.select(*setting_names(presets), "n_quotes", "mean_strategy_pct", "mean_hold_pct", "beat_share")
