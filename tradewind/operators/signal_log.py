"""Signal log upkeep: deduplication, retention, latest batch, merge and history analytics.

The log is append-only data: one row per screened (date, quote, preset) per
run, numbered by ``seq``. Every operator here is a pure function of the stored
log, so a merge is written as a new version and a rerun reproduces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.tables import append_by_name, keep_last, retain_last
from tradewind.sources.tables import SIGNAL_LOG_COLUMNS

LOG_KEY = ["date", "quote", "preset"]


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per (date, quote, preset): the copy with the greatest ``seq``.

    A hash aggregate with ``max_by`` (combined map-side) rather than a sort.
    """
    return keep_last(log, LOG_KEY, ["seq"])


def latest_batch(log: DataFrame) -> DataFrame:
    """Rows of the most recent run: those whose ``rec_date`` is the greatest.

    The one-row maximum is broadcast into a semi join.
    """
    last = log.agg(F.max("rec_date").alias("rec_date"))
    return log.join(F.broadcast(last), "rec_date", "left_semi")


def append_run(log: DataFrame, new_rows: DataFrame, rec_date, base: int | None = None) -> DataFrame:
    """Every row of ``log`` and the new rows of a run for ``rec_date``.

    Old rows of the same run date are dropped (so a rerun replaces them); the
    new rows are numbered after ``base``, by default the greatest remaining ``seq``. Rows that a newer
    copy supersedes stay. ``new_rows`` carry a 1-based ``seq`` within the run.
    """
    day = F.lit(rec_date).cast("date")
    kept = log.where(F.col("rec_date") != day)
    if base is None:
        base = kept.agg(F.max("seq")).first()[0] or 0
    numbered = new_rows.withColumn("seq", (F.lit(base) + F.col("seq")).cast("long"))
    return append_by_name(kept, numbered).select(*SIGNAL_LOG_COLUMNS)


def merge_log(log: DataFrame, new_rows: DataFrame, rec_date, cap: int = 6000) -> DataFrame:
    """The log after a run for ``rec_date``: the latest copy per (date, quote, preset), the newest ``cap`` rows."""
    return retain_last(dedup_log(append_run(log, new_rows, rec_date)), cap, ["seq"])


def publish(log: DataFrame, new_rows: DataFrame, rec_date) -> DataFrame:
    """The whole log after a run for ``rec_date``, one row per (date, quote, preset), to be stored.

    A run can move a bar from an earlier run date, whose row the stored log then lacks. A rerun
    therefore takes its first number from the run's own stored rows, and writes the same log again.
    """
    mine = F.col("rec_date") == F.lit(rec_date).cast("date")
    others, first = log.agg(F.max(F.when(~mine, F.col("seq"))), F.min(F.when(mine, F.col("seq")))).first()
    return dedup_log(append_run(log, new_rows, rec_date, max(others or 0, (first or 1) - 1)))


def transitions(dedup: DataFrame) -> DataFrame:
    """Runs at which a (quote, preset)'s logged signal differs from its previous one.

    Null counts as a value of its own, so a first row is reported only when its
    signal is not null.
    """
    w = Window.partitionBy("quote", "preset").orderBy("rec_date", "date", "seq")
    prev = F.lag("signal").over(w)
    marked = dedup.select("quote", "preset", "rec_date", "date", "signal", prev.alias("prev_signal"))
    return marked.where(~F.col("signal").eqNullSafe(F.col("prev_signal"))).select(
        "quote", "preset", "rec_date", "date", "prev_signal", "signal"
    )
