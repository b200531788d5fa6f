"""Intraday jobs over recorded quote polls: the batch form of the alert pipeline.

The streaming form in :mod:`tradewind.streaming.intraday` produces the same
alerts and tick log from a stream of polls.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.scan import DEFAULT_BUCKET
from tradewind.operators import intraday as I
from tradewind.operators.bars import latest_load
from tradewind.operators.indicators import load_presets
from tradewind.operators.subscribers import refresh
from tradewind.plans.daily import screens_of
from tradewind.session import cut_lineage, scratch_path
from tradewind.sources.sinks import write_version
from tradewind.sources.tables import LEVEL_COLUMNS, TICK_COLUMNS, Tables

TICK_LOG_CAP = 20000


def _watch(spark: SparkSession, folder: str) -> DataFrame:
    return I.watchlist(Tables(spark, folder).signal_log)


def _signals(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched in-session polls with their tick signal; repeated polls are kept here
    and dropped by the steps that need one row per poll."""
    t = Tables(spark, folder)
    return I.with_signal(I.enrich(I.session_ticks(t.quote_ticks), _watch(spark, folder)))


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return I.latch_state(Tables(spark, folder).tick_log, _watch(spark, folder))


def session_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Polls stamped inside trading sessions, one per ``seq``."""
    return I.session_filter(Tables(spark, folder).quote_ticks)


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return _watch(spark, folder)


def enrich_ticks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.enrich(I.session_filter(t.quote_ticks), _watch(spark, folder))


def tick_signal(spark: SparkSession, folder: str) -> DataFrame:
    signals = _signals(spark, folder).dropDuplicates(["seq", "preset"])
    return signals.select("seq", "preset", "quote", "ts", "last", "low", "signal")


def latch_state(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder)


def alert_latch(spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Alternating buy and sell alerts per (quote, preset), starting from the stored flags."""
    return I.alert_latch(_signals(spark, folder), _state(spark, folder), bucket_size)


def minute_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return I.minute_snapshot(_signals(spark, folder))


def tick_log_merge(spark: SparkSession, folder: str, cap: int | None = TICK_LOG_CAP, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Today's minute snapshots merged into the tick log with each key's final flags."""
    scanned = I.scan_signals(_signals(spark, folder), bucket_size)
    flags = I.flags_from_scan(scanned, _state(spark, folder))
    return I.merge_tick_log(Tables(spark, folder).tick_log, I.minute_snapshot(scanned), flags, cap)


def alert_routing(spark: SparkSession, folder: str) -> DataFrame:
    subs = refresh(Tables(spark, folder).subscribers)
    return I.route(alert_latch(spark, folder), subs)


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    alerts = alert_latch(spark, folder)
    return alerts.select("quote", "preset", "seq", "side", I.alert_text().alias("text"))


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return I.alert_summary(alert_latch(spark, folder))


def alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The price move after every alert, to judge the intraday signals."""
    t = Tables(spark, folder)
    bars = latest_load(t.daily_bars).select("quote", "date", "close")
    return I.alert_outcomes(alert_latch(spark, folder), I.session_ticks(t.quote_ticks), bars)


def daily_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """(day, run_date, quote, preset, levels): what was watched on each day with polls.

    A day's list comes from the latest run date or trading date before it: from the log
    if that run was logged, else from a screen of the stored bars.
    """
    t = Tables(spark, folder)
    # dates only: their number is bounded by the calendar
    days = sorted(r[0] for r in t.quote_ticks.select(F.to_date("ts")).distinct().collect() if r[0] is not None)
    logged = {r[0] for r in t.signal_log.select("rec_date").distinct().collect()}
    known = sorted(logged | {r[0] for r in t.daily_bars.select("date").distinct().collect()})
    runs = [(day, known[bisect_left(known, day) - 1]) for day in days if known and known[0] < day]
    if not runs:
        return spark.createDataFrame([], "day date, run_date date").join(_watch(spark, folder).select(*I.KEY, *LEVEL_COLUMNS))
    lists = I.logged_watchlists(t.signal_log)
    missed = sorted({run for _, run in runs if run not in logged})
    if missed:
        screens = screens_of(t.daily_bars, load_presets(t.presets), missed).where(F.col("signal") == "Entry")
        lists = lists.unionByName(screens.select(*lists.columns))
    calendar = F.broadcast(spark.createDataFrame(runs, "day date, run_date date"))
    return lists.withColumnRenamed("rec_date", "run_date").join(calendar, "run_date").select(
        "day", "run_date", *I.KEY, *LEVEL_COLUMNS)


def alert_replay(
    spark: SparkSession, folder: str, log_base: str | None = None, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """The alerts of the stored polls, each day against the watchlist that the run before it gave.

    The latch goes on over all days; a key keeps its flags while it is off the list. The tick log
    with the final flags is written, uncut, as a new version under ``log_base``.
    """
    t = Tables(spark, folder)
    lists = cut_lineage(daily_watchlists(spark, folder))
    scanned = I.scan_signals(I.with_signal(I.enrich_by_day(I.session_ticks(t.quote_ticks), lists)), bucket_size)
    state = cut_lineage(I.latch_state(t.tick_log, lists.select(*I.KEY).distinct()))
    log = I.merge_tick_log(t.tick_log, I.minute_snapshot(scanned), I.flags_from_scan(scanned, state), cap=None)
    write_version(log, log_base or scratch_path(spark, "replayed-tick-log"))
    return I.alerts_from_scan(scanned, state, ("run_date",))


def tick_validation(spark: SparkSession, folder: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    return I.validate_ticks(Tables(spark, folder).quote_ticks.select(*TICK_COLUMNS), bucket_size)


def hot_symbols_approx(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    return I.hot_symbols(Tables(spark, folder).quote_ticks, share)


def tick_prior_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    bars = latest_load(t.daily_bars).select("quote", "date", "close")
    return I.prior_check(t.quote_ticks, bars)


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts routed to subscribers with their message text (the batch form of the stream)."""
    return I.routed_messages(alert_latch(spark, folder), refresh(Tables(spark, folder).subscribers))


def run_tick_validation(spark: SparkSession, folder: str, quarantine: str) -> str:
    """Writes every poll with at least one flag to the quarantine table (a new version)."""
    flags = ["repeated", "late", "out_of_session", "no_trade", "missing_low", "missing_volume"]
    checked = tick_validation(spark, folder)
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    return write_version(checked.where(any_flag), quarantine)


def run_tick_log_merge(spark: SparkSession, folder: str, log_base: str, bucket_size: int = DEFAULT_BUCKET) -> str:
    """Merges the polls into the newest tick log under ``log_base`` (at first the stored
    one) and writes every row of the result as a new version.

    Alerts go on from the flags logged before the first day of the polls, so a rerun
    writes the same log again.
    """
    from tradewind.sources import sinks

    t = Tables(spark, folder)
    log = sinks.newest(spark, log_base, t.tick_log)
    first_day = t.quote_ticks.agg(F.min(F.to_date("ts"))).first()[0]
    earlier = log if first_day is None else log.where(F.to_date("ts") < F.lit(first_day))
    scanned = I.scan_signals(_signals(spark, folder), bucket_size)
    flags = I.flags_from_scan(scanned, I.latch_state(earlier, _watch(spark, folder)))
    return sinks.write_version(I.merge_tick_log(log, I.minute_snapshot(scanned), flags, cap=None), log_base)
