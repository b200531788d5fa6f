"""Persisted job steps: versioned writes, idempotent reruns, quarantines."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tradewind.operators.signal_log import append_run
from tradewind.plans import daily, intraday, reports
from tradewind.sources.sinks import latest_version


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_rerun_writes_the_same_log(spark, sf001):
    base = os.path.join(tempfile.mkdtemp(prefix="publish-"), "signal_log")
    first = reports.run_signal_log_publish(spark, sf001, base)
    second = reports.run_signal_log_publish(spark, sf001, base)
    assert first != second and latest_version(spark, base) == second
    assert _rows(spark.read.parquet(first)) == _rows(spark.read.parquet(second))


def test_report_rerun_replaces_its_outbox(spark, sf001):
    work = tempfile.mkdtemp(prefix="report-")
    out = reports.run_subscriber_report(spark, sf001, os.path.join(work, "outbox"), os.path.join(work, "subs"))
    again = reports.run_subscriber_report(spark, sf001, os.path.join(work, "outbox"), os.path.join(work, "subs"))
    assert out["outbox"] == again["outbox"]
    box = spark.read.parquet(os.path.join(work, "outbox"))
    assert box.count() == box.select("id_name", "seq").distinct().count() > 0


def test_validation_splits_the_store(spark, sf001):
    work = tempfile.mkdtemp(prefix="validate-")
    paths = daily.run_bar_validation(spark, sf001, os.path.join(work, "clean"), os.path.join(work, "quarantine"))
    clean, bad = paths["clean"], paths["quarantine"]
    total = daily.bar_validation(spark, sf001).count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == total
    assert spark.read.parquet(bad).where(F.col("valid")).count() == 0


def test_screen_outputs_are_partitioned_by_run_date(spark, sf001):
    work = tempfile.mkdtemp(prefix="screen-")
    paths = daily.run_daily_screen(spark, sf001, work)
    written = spark.read.parquet(paths["screen"])
    assert written.count() == daily.daily_screen(spark, sf001).count()
    assert any(name.startswith("rec_date=") for name in os.listdir(paths["screen"]))


def test_tick_quarantine_and_log_version(spark, sf001):
    work = tempfile.mkdtemp(prefix="ticks-")
    quarantine = intraday.run_tick_validation(spark, sf001, os.path.join(work, "quarantine"))
    assert spark.read.parquet(quarantine).count() > 0
    path = intraday.run_tick_log_merge(spark, sf001, os.path.join(work, "tick_log"))
    assert spark.read.parquet(path).count() == intraday.tick_log_merge(spark, sf001, cap=None).count()
    again = intraday.run_tick_log_merge(spark, sf001, os.path.join(work, "tick_log"))
    assert spark.read.parquet(path).exceptAll(spark.read.parquet(again)).isEmpty()


def test_rerun_keeps_numbers_when_the_last_row_was_superseded(spark, sf001):
    log = reports._log(spark, sf001).limit(3).withColumns({
        "seq": F.monotonically_increasing_id() + 1, "rec_date": F.lit("2026-01-05").cast("date")}).checkpoint()
    day = "2026-01-06"
    run = log.where("seq = 3").withColumns({"seq": F.lit(1), "rec_date": F.lit(day).cast("date")})
    once = append_run(log, run, day)
    assert _rows(once.select("seq")) == _rows(append_run(once, run, day).select("seq")) == [(1,), (2,), (3,), (4,)]


def test_report_completes_after_a_broken_write(spark, sf001):
    work = tempfile.mkdtemp(prefix="broken-")
    run_ts = dt.datetime(2026, 1, 5, 18)
    os.makedirs(os.path.join(work, "outbox", "run=20260105T180000", "v=2026", "_temporary"))
    out = reports.run_subscriber_report(spark, sf001, os.path.join(work, "outbox"), os.path.join(work, "subs"), run_ts)
    assert spark.read.parquet(out["outbox"]).count() == reports.subscriber_report(spark, sf001).count()
