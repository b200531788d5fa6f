"""Evening jobs made of several stored stages: the whole daily run and the catch-up of missed runs.

Each stage reads what the one before stored. A job that broke off goes on after
its last finished stage.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import screening as S
from tradewind.operators import signal_log as SL
from tradewind.operators import subscribers as SUB
from tradewind.operators.indicators import load_presets
from tradewind.plans import daily, loads, reports
from tradewind.session import scratch_path
from tradewind.sources import pages as P
from tradewind.sources import sinks
from tradewind.sources.tables import BAR_COLUMNS, SIGNAL_LOG_COLUMNS, Tables


class Stages:
    """Remembers where each finished stage of one run stored its result."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def run(self, name: str, stage: Callable[[], str]) -> str:
        """The path that ``stage`` returned when it first finished; it runs only while there is none."""
        record = os.path.join(self.folder, name)
        done = sinks.latest_version(self.spark, record)
        if done:
            return self.spark.read.parquet(done).first()["path"]
        path = stage()
        sinks.write_version(self.spark.createDataFrame([(path,)], "path string"), record)
        return path


# --- missed runs ------------------------------------------------------------------------

def run_signal_log_catch_up(spark: SparkSession, folder: str, log_base: str) -> str:
    """Publishes the screen of every trading date after the log's last run; returns the newest log version.

    All missed dates are screened in one pass. Their results are then merged date by date,
    each into the version that the previous one stored, so a break loses at most one merge.
    """
    t = Tables(spark, folder)
    path = sinks.latest_version(spark, log_base)
    if path is None:
        path = sinks.write_version(SL.dedup_log(t.signal_log.select(*SIGNAL_LOG_COLUMNS)), log_base)
    last = spark.read.parquet(path).agg(F.max("rec_date")).first()[0]
    dates = t.daily_bars.select("date").distinct()
    missed = sorted(r["date"] for r in (dates if last is None else dates.where(F.col("date") > F.lit(last))).collect())
    if not missed:
        return path
    screens = S.rank_signals(daily.screens_of(t.daily_bars, load_presets(t.presets), missed))
    ranked = spark.read.parquet(sinks.write_version(screens, scratch_path(spark, "missed-screens"), ["rec_date"]))
    for day in missed:
        log = spark.read.parquet(path)
        path = sinks.write_version(SL.publish(log, ranked.where(F.col("rec_date") == F.lit(day)), day), log_base)
    return path


def signal_log_catch_up(spark: SparkSession, folder: str, log_base: str | None = None) -> DataFrame:
    """The signal log with every missed trading date screened and merged, one run after the other."""
    path = run_signal_log_catch_up(spark, folder, log_base or scratch_path(spark, "signal-log"))
    return spark.read.parquet(path).select(*SIGNAL_LOG_COLUMNS)


# --- the whole evening ------------------------------------------------------------------

def run_evening(spark: SparkSession, folder: str, out_dir: str, run_ts: dt.datetime | None = None) -> dict[str, str]:
    """Loads the fetched pages, screens their bars, publishes the log and writes every subscriber's messages.

    Returns where each stage stored its result under ``out_dir``. A run is known by its pages: with the
    same ones again only unfinished stages run, so nobody gets a message twice.
    """
    t = Tables(spark, folder)
    pages = t.web_pages.agg(F.hex(F.bit_xor(F.xxhash64("page_id", "kind", "quote", "fetched_at", "html")))).first()[0]
    stages = Stages(spark, os.path.join(out_dir, "runs", f"pages-{pages or 'none'}"))

    def store(name: str, make: Callable[[], DataFrame]) -> str:
        return stages.run(name, lambda: sinks.write_version(make(), os.path.join(out_dir, name)))

    def loaded(name: str) -> DataFrame:
        return spark.read.parquet(paths[name])

    paths: dict[str, str] = {}
    bars, rejects = P.history_bars(t.web_pages)
    paths["bars"] = store("bars", lambda: bars.join(loads.select_universe(spark, folder), "quote", "left_semi"))
    paths["rejects"] = store("rejects", lambda: rejects)
    paths["load_audit"] = store("load_audit", lambda: loads.universe_load_audit(spark, folder))
    paths["index_performance"] = stages.run("index_performance", lambda: loads.run_index_performance_refresh(
        spark, folder, os.path.join(out_dir, "index_performance")))

    day = S.greatest_date(loaded("bars"))

    def published() -> DataFrame:
        first = t.signal_log.select(*SIGNAL_LOG_COLUMNS)
        log = sinks.newest(spark, os.path.join(out_dir, "signal_log"), first)
        if day is None:
            return SL.dedup_log(log)
        indicators = S.snapshot_indicators(loaded("bars").select(*BAR_COLUMNS), load_presets(t.presets), day)
        return SL.publish(log, S.rank_signals(S.screen_rows(indicators, F.lit(day))), day)

    paths["signal_log"] = store("signal_log", published)
    sheet = sinks.newest(spark, os.path.join(out_dir, "subscribers"), t.subscribers)
    paths["outbox"] = store("outbox", lambda: reports.report_of(loaded("signal_log"), SUB.refresh(sheet)))
    sent = run_ts or dt.datetime.combine(day or dt.date(1970, 1, 1), dt.time(18, 0))
    paths["subscribers"] = store("subscribers", lambda: SUB.stamp_last_sent(sheet, SUB.refresh(sheet).where("active"), sent))
    return paths


def daily_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The messages of one whole evening run over the fetched pages."""
    return spark.read.parquet(run_evening(spark, folder, out_dir or scratch_path(spark, "evening"))["outbox"])
