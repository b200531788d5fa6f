"""Signal log and subscriber jobs: log upkeep, the daily publish, digests and the outbox."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators import digest as DG
from tradewind.operators import screening as S
from tradewind.operators import signal_log as SL
from tradewind.operators import subscribers as SUB
from tradewind.operators.tables import retain_last
from tradewind.operators.bars import latest_load
from tradewind.plans import daily
from tradewind.sources import sinks
from tradewind.sources.tables import SIGNAL_LOG_COLUMNS, Tables

LOG_CAP = 6000


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).signal_log.select(*SIGNAL_LOG_COLUMNS)


def _subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return SUB.refresh(Tables(spark, folder).subscribers)


# --- signal log ---------------------------------------------------------------------

def signal_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (date, quote, preset), the latest logged copy winning."""
    return SL.dedup_log(_log(spark, folder))


def signal_log_retention(spark: SparkSession, folder: str, cap: int = LOG_CAP) -> DataFrame:
    """The deduplicated log trimmed to its ``cap`` most recent rows."""
    return retain_last(SL.dedup_log(_log(spark, folder)), cap, ["seq"])


def signal_log_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows of the most recent run, repeats included."""
    return SL.latest_batch(_log(spark, folder))


def signal_log_publish(spark: SparkSession, folder: str, rec_date=None, cap: int = LOG_CAP) -> DataFrame:
    """Screen, rank and merge one run into the signal log; returns the new log."""
    day = daily._as_of(spark, folder, rec_date)
    ranked = S.rank_signals(daily.daily_screen(spark, folder, day))
    return SL.merge_log(_log(spark, folder), ranked, day, cap)


def signal_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return SL.transitions(SL.dedup_log(_log(spark, folder)))


def signal_outcomes(spark: SparkSession, folder: str, horizons: tuple[int, ...] = (5, 20)) -> DataFrame:
    """Price move ``k`` bars after each logged Entry or Exit, from the stored bars.

    Each logged row is placed among its symbol's bars by date (one shuffle by
    symbol), which gives the position of the k-th later bar; that bar's close
    is then fetched with an equi-join on (quote, position).
    """
    from tradewind.functions.numeric import div, r2

    events = SL.dedup_log(_log(spark, folder)).where(F.col("signal").isin("Entry", "Exit")).select(
        "date", "quote", "preset", "rec_date", "signal"
    )
    bars = latest_load(Tables(spark, folder).daily_bars).select("quote", "date", "close")
    order = Window.partitionBy("quote").orderBy("date")
    placed_bars = bars.select("quote", "date", "close", (F.row_number().over(order) - 1).alias("pos"))
    marks = events.select("quote", "date").distinct()
    both = placed_bars.select("quote", "date", F.lit(1).alias("_bar")).unionByName(
        marks.select("quote", "date", F.lit(0).alias("_bar"))
    )
    upto = Window.partitionBy("quote").orderBy("date", F.col("_bar").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = both.select("quote", "date", "_bar", F.sum("_bar").over(upto).alias("_n_le"))
    marks = counted.where(F.col("_bar") == 0).select("quote", "date", "_n_le")
    out = events.join(marks, ["quote", "date"], "left").join(
        placed_bars.select("quote", "date", F.col("close").alias("base_close")), ["quote", "date"], "left"
    )
    cols = []
    for k in horizons:
        later = placed_bars.select(
            "quote", F.col("pos").alias(f"_p{k}"), F.col("close").alias(f"_c{k}")
        )
        out = out.withColumn(f"_p{k}", F.col("_n_le") - 1 + k).join(later, ["quote", f"_p{k}"], "left")
        change = div(F.col(f"_c{k}") - F.col("base_close"), F.col("base_close"))
        cols.append(r2(change * F.lit(100.0)).alias(f"ret_{k}_pct"))
    return out.select("date", "quote", "preset", "rec_date", "signal", "base_close", *cols)


def signal_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of logged entries that rose, and of exits that fell, after 5 and 20 bars."""
    events = SL.dedup_log(_log(spark, folder)).where(F.col("signal").isin("Entry", "Exit")).select(
        "date", "quote", "preset", "signal")
    days = Window.partitionBy("quote").orderBy("date")
    bars = latest_load(Tables(spark, folder).daily_bars).select(
        "quote", "date", "close", *[F.lead("close", k).over(days).alias(f"close_{k}") for k in (5, 20)])
    found = events.join(bars, ["quote", "date"], "left")
    rates = []
    for k in (5, 20):
        move = F.col(f"close_{k}") - F.col("close")
        hit = F.when(F.col("signal") == "Entry", move > 0).otherwise(move < 0)
        rates += [F.count(move).alias(f"n_{k}"), F.avg(F.when(move.isNotNull(), hit.cast("double"))).alias(f"hit_rate_{k}")]
    return found.groupBy("preset", "signal").agg(F.count(F.lit(1)).alias("n_signals"), *rates)


# --- subscribers --------------------------------------------------------------------

def subscriber_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _subscribers(spark, folder)


def _default_name(spark: SparkSession, folder: str) -> str | None:
    """The name on the sheet's last row: a default for lookups and deletes."""
    row = Tables(spark, folder).subscribers.orderBy(F.col("sheet_row").desc()).select("id_name").first()
    return row[0] if row else None


def subscriber_lookup(spark: SparkSession, folder: str, id_name: str | None = None) -> DataFrame:
    """A subscriber's first sheet row by exact name (default: the name on the last row)."""
    name = id_name if id_name is not None else _default_name(spark, folder)
    return SUB.lookup(Tables(spark, folder).subscribers, name).select(*SUB.SHEET_COLUMNS)


def subscriber_delete(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Sheet rows without the listed names (default: the name on the last row)."""
    if names is None:
        first = _default_name(spark, folder)
        names = [first] if first is not None else []
    out = SUB.delete(Tables(spark, folder).subscribers, names)
    return out.select(*SUB.SHEET_COLUMNS)


def default_run_ts(spark: SparkSession, folder: str) -> dt.datetime:
    """The report run time when none is given: 18:00 on the log's latest run date."""
    last = Tables(spark, folder).signal_log.agg(F.max("rec_date")).first()[0]
    return dt.datetime.combine(last, dt.time(18, 0)) if last else dt.datetime(1970, 1, 1)


def subscriber_last_sent_update(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Stamps ``run_ts`` on the first sheet row of every active subscriber."""
    ts = run_ts if run_ts is not None else default_run_ts(spark, folder)
    sheet = Tables(spark, folder).subscribers
    reported = _subscribers(spark, folder).where(F.col("active")).select("id_name")
    return SUB.stamp_last_sent(sheet, reported, ts)


# --- digests ------------------------------------------------------------------------

def subscriber_signals(spark: SparkSession, folder: str) -> DataFrame:
    return DG.subscriber_signals(DG.batch_signals(_log(spark, folder)), _subscribers(spark, folder))


def signal_digest(spark: SparkSession, folder: str) -> DataFrame:
    return DG.signal_digest(_log(spark, folder), _subscribers(spark, folder))


def _picks(spark: SparkSession, folder: str) -> DataFrame:
    return DG.top_picks(DG.batch_signals(_log(spark, folder)), _subscribers(spark, folder))


def top_picks(spark: SparkSession, folder: str) -> DataFrame:
    return _picks(spark, folder).select("id_name", "pick", "quote", "signal", "date")


def pick_cards(spark: SparkSession, folder: str) -> DataFrame:
    return _picks(spark, folder).select("id_name", "pick", "quote", DG.card_text().alias("text"))


def report_of(log: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Outbox rows for the latest run of ``log``: each active subscriber's digest and, with messages on, pick cards."""
    picks = DG.top_picks(DG.batch_signals(log), subscribers)
    return DG.outbox(DG.signal_digest(log, subscribers), picks, subscribers)


def subscriber_report(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox for the stored signal log."""
    return report_of(_log(spark, folder), _subscribers(spark, folder))


# --- persisted job steps ------------------------------------------------------------

def run_signal_log_publish(spark: SparkSession, folder: str, log_base: str, rec_date=None) -> str:
    """Adds one run to the newest log version under ``log_base`` (or the stored log
    when there is none yet) and writes the whole log as a new version.

    The stored log has one row per (date, quote, preset). A rerun for the same run date
    writes the same log again.
    """
    day = daily._as_of(spark, folder, rec_date)
    ranked = S.rank_signals(daily.daily_screen(spark, folder, day))
    log = sinks.newest(spark, log_base, _log(spark, folder))
    return sinks.write_version(SL.publish(log, ranked, day), log_base)


def run_subscriber_report(
    spark: SparkSession, folder: str, outbox_base: str, sheet_base: str, run_ts=None
) -> dict[str, str]:
    """Writes the run's outbox and stamps ``last_sent`` on the newest subscriber sheet.

    The outbox of a run lies in its own ``run=<timestamp>`` folder. It is written only
    while that run has no finished one, so a rerun sends nothing twice (rows are keyed
    by id_name and seq) and a write that broke off does not stop it. The stamped sheet
    is written as a new version.
    """
    ts = run_ts if run_ts is not None else default_run_ts(spark, folder)
    run_dir = os.path.join(outbox_base, f"run={ts:%Y%m%dT%H%M%S}")
    outbox = sinks.latest_version(spark, run_dir) or sinks.write_version(subscriber_report(spark, folder), run_dir)
    sheet = sinks.newest(spark, sheet_base, Tables(spark, folder).subscribers)
    stamped = SUB.stamp_last_sent(sheet, SUB.refresh(sheet).where(F.col("active")), ts)
    return {"outbox": outbox, "subscribers": sinks.write_version(stamped, sheet_base)}
