"""Walk-forward backtest jobs over every symbol's full bar history and every preset."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import backtest as BT
from tradewind.operators import screening as S
from tradewind.operators.bars import clean_bars
from tradewind.operators.forward_test import forward_test
from tradewind.operators.indicators import load_presets
from tradewind.operators.preset_search import search_presets
from tradewind.session import cut_lineage
from tradewind.sources.csv_bars import read_bars_csv
from tradewind.sources.tables import Tables


PAST_COLUMNS = ["n_days", "hold_pct", "strategy_pct", "strategy_lag1_pct"]


def _inputs(spark: SparkSession, folder: str):
    from tradewind.plans.daily import _presets

    return clean_bars(Tables(spark, folder).daily_bars), _presets(spark, folder)


def walk_forward_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar's indicators as seen from its own trailing 100-bar slice."""
    wf = BT.walk_forward(*_inputs(spark, folder))
    return wf.select(
        "preset", "quote", "date", "close", "value_m", "sma_s", "sma_l",
        "sto_k", "sto_d", "gl_ratio", "gl_ratio_slow", "close_avg",
    )


def backtest_signals(spark: SparkSession, folder: str) -> DataFrame:
    wf = BT.walk_forward(*_inputs(spark, folder))
    return wf.select("preset", "quote", "date", "close", BT.backtest_signal().alias("raw_signal"))


def carry_position(spark: SparkSession, folder: str) -> DataFrame:
    out = BT.carry_position(backtest_signals(spark, folder))
    return out.select("preset", "quote", "date", "day", "close", "raw_signal", "signal")


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward backtest of every preset over every symbol against buy-and-hold."""
    return BT.strategy_backtest(*_inputs(spark, folder))


def hold_return(spark: SparkSession, folder: str) -> DataFrame:
    return strategy_backtest(spark, folder).select("preset", "quote", "date", "hold_pct")


def strategy_return(spark: SparkSession, folder: str) -> DataFrame:
    return strategy_backtest(spark, folder).select(
        "preset", "quote", "date", "strategy_pct", "strategy_lag1_pct"
    )


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return BT.backtest_summary(strategy_backtest(spark, folder))


def preset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return BT.preset_comparison(backtest_summary(spark, folder))


def backtest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Every position the strategy took, with its holding time and return."""
    return BT.backtest_trades(carry_position(spark, folder))


def preset_equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each preset's return over time on the whole market, against holding it."""
    return BT.equity_curve(strategy_backtest(spark, folder))


def preset_search(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of every mix of the presets' moving-average, channel and stochastic lengths."""
    return search_presets(*_inputs(spark, folder))


def preset_forward_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether settings chosen by a year's prices hold up in the quarter after it."""
    return forward_test(*_inputs(spark, folder))


def price_file_report(spark: SparkSession, path: str, presets: DataFrame) -> DataFrame:
    """Screens and backtests a folder of downloaded price files, one ``<symbol>.BK.csv`` each.

    Every row of the screen for the newest date comes with its preset's past returns on that symbol.
    """
    settings = load_presets(presets)
    bars = cut_lineage(read_bars_csv(spark, path, glob="*.BK.csv").repartition("quote"))
    day = S.greatest_date(bars)
    screen = S.screen_rows(S.snapshot_indicators(bars, settings, day), F.lit(day).cast("date"))
    past = BT.backtest_summary(BT.strategy_backtest(bars, settings))
    return screen.join(past.select("preset", "quote", *PAST_COLUMNS), ["preset", "quote"], "left").select(
        "rec_date", "preset", "quote", "date", "close", "buy_score", "signal", *PAST_COLUMNS)


def run_backtest(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Writes the backtest table and its per-(preset, quote) summary under ``out_dir`` as new versions.

    The backtest is written first and the summary is computed from the written
    table, so the walk-forward pass runs once and lineage is cut between them.
    """
    from tradewind.sources.sinks import write_version

    bt_path = write_version(strategy_backtest(spark, folder), os.path.join(out_dir, "backtest"), ["preset"])
    written = spark.read.parquet(bt_path)
    sum_path = write_version(BT.backtest_summary(written), os.path.join(out_dir, "backtest_summary"))
    return {"backtest": bt_path, "backtest_summary": sum_path}
