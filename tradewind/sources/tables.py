"""Readers for the stored tables of a market data folder.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Every reader returns a lazy DataFrame, so column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "daily_bars",
    "quote_ticks",
    "web_pages",
    "presets",
    "subscribers",
    "profiles",
    "signal_log",
    "tick_log",
    "index_performance",
)

BAR_COLUMNS = ["quote", "date", "open", "high", "low", "close", "adj_close", "volume"]

TICK_COLUMNS = [
    "seq", "ts", "time", "hour", "minute", "quote", "last", "change", "change_pct",
    "prior", "open", "high", "low", "volume", "value",
]

INDICATOR_COLUMNS = [
    "value_m", "chg_d_pct", "chg_w_pct", "chg_m_pct", "sto_k", "sto_d",
    "volume_sma_s", "volume_sma_l", "volume_break_h", "volume_avg",
    "breakout_l", "breakout_h", "breakout_m", "breakout_mh", "breakout_ml",
    "sma_s", "sma_l", "gain", "loss", "gl_ratio", "gl_ratio_slow", "gl_ratio_avg",
    "drawdown_pct", "max_drawdown_pct", "nday_drawdown_pct", "nday_range_pct", "atr_pct",
]

SIGNAL_LOG_COLUMNS = (
    ["rec_date", "date", "quote", "preset", "open", "high", "low", "close", "adj_close", "volume"]
    + INDICATOR_COLUMNS
    + ["buy_score", "signal", "seq"]
)

LEVEL_COLUMNS = ["breakout_h", "breakout_l", "breakout_mh", "breakout_ml"]

TICK_LOG_COLUMNS = TICK_COLUMNS + ["preset"] + LEVEL_COLUMNS + ["signal", "send_buy", "send_sell"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for every stored table of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

