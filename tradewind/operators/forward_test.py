"""Forward test of searched settings: chosen by one year's prices, traded in the quarter after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import div, rnd
from tradewind.operators.backtest import evaluated, in_slices
from tradewind.operators.indicators import Preset
from tradewind.operators.preset_search import ENTRY, setting_names, signal_changes

YEAR = 4  # quarters


def evaluated_days(bars: DataFrame) -> DataFrame:
    """(quote, _pos, day, date, change): every evaluated bar, numbered from 1, with its change in percent."""
    order = Window.partitionBy("quote").orderBy("_pos")
    before = F.lag("close").over(order)
    return evaluated(in_slices(bars)).select(
        "quote", "_pos", F.row_number().over(order).alias("day"), "date",
        (div(F.col("close") - before, before) * F.lit(100.0)).alias("change"))


def held_returns(bars: DataFrame, presets: list[Preset]) -> DataFrame:
    """(setting, date, day_pct): the mean change of the symbols that a setting holds, where it holds any.

    A position runs between two changes of a setting's signal, so only its own days are
    taken from the symbol's list of changes, which the trading calendar bounds.
    """
    days = evaluated_days(bars)
    moves = days.groupBy("quote").agg(F.sort_array(F.collect_list(F.struct("day", "date", "change"))).alias("moves"))
    order = Window.partitionBy("quote", "setting").orderBy("day")
    spans = signal_changes(bars, presets).join(days.select("quote", "_pos", "day"), ["quote", "_pos"]).select(
        "quote", "setting", "signal", "day", F.lead("day").over(order).alias("until")).where(F.col("signal") == ENTRY)
    held = F.slice("moves", F.col("day") + 1, F.coalesce("until", F.size("moves")) - F.col("day"))
    return spans.join(moves, "quote").select("setting", F.inline(held)).where(F.col("change").isNotNull()).groupBy(
        "setting", "date").agg(F.avg("change").alias("day_pct"))


def forward_test(bars: DataFrame, presets: list[Preset]) -> DataFrame:
    """Each quarter's settings ranked by the year before, with what they then earned, in percent.

    ``past_pct`` adds up a setting's daily returns over the four quarters before,
    ``next_pct`` those of the quarter itself and ``market_pct`` the market's. A
    quarter without trading dates, or with none in the year before it, has no rows.
    No price of a quarter moves its ranks.
    """
    n = len(presets)
    if not n:
        raise ValueError("no presets to test")
    quarter = F.trunc("date", "quarter").alias("quarter")
    earned = held_returns(bars, presets).groupBy("setting", quarter).agg(F.sum("day_pct").alias("earned"))
    market = evaluated_days(bars).where(F.col("change").isNotNull()).groupBy("date").agg(F.avg("change").alias("market"))
    quarters = market.groupBy(quarter).agg(F.sum("market").alias("market_pct"))
    every = quarters.select("*", F.explode(F.sequence(F.lit(0), F.lit(n**3 - 1))).alias("setting"))
    number = F.year("quarter") * YEAR + F.quarter("quarter")
    year_before = Window.partitionBy("setting").orderBy(number).rangeBetween(-YEAR, -1)
    results = every.join(earned, ["setting", "quarter"], "left").withColumn("next_pct", F.coalesce("earned", F.lit(0.0))).select(
        "quarter", *setting_names(presets), F.sum("next_pct").over(year_before).alias("past_pct"), "next_pct", "market_pct",
    ).where(F.col("past_pct").isNotNull())
    best_first = Window.partitionBy("quarter").orderBy(
        rnd("past_pct", 6).desc(), "sma_preset", "breakout_preset", "sto_preset")
    return results.select(
        "quarter", "sma_preset", "breakout_preset", "sto_preset", "past_pct",
        F.row_number().over(best_first).alias("past_rank"), "next_pct", "market_pct")
