"""Signal log merge, digests and picks."""

import datetime as dt

from pyspark.sql import functions as F
from tradewind.operators import signal_log as SL
from tradewind.operators.screening import rank_signals
from tradewind.plans import daily, reports
from tradewind.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_is_idempotent(spark, sf001):
    day = daily._as_of(spark, sf001, None)
    once = reports.signal_log_publish(spark, sf001, day).cache()
    ranked = rank_signals(daily.daily_screen(spark, sf001, day))
    twice = SL.merge_log(once, ranked, day)
    assert _rows(once) == _rows(twice)
    assert once.where(F.col("rec_date") == F.lit(day)).count() == daily.daily_screen(spark, sf001, day).count()
    keys = once.select("date", "quote", "preset")
    assert keys.count() == keys.distinct().count()


def test_retention_keeps_the_newest_rows(spark, sf001):
    full = reports.signal_log_dedup(spark, sf001)
    kept = reports.signal_log_retention(spark, sf001, cap=100)
    seqs = sorted((r[0] for r in full.select("seq").collect()), reverse=True)[:100]
    assert sorted(r[0] for r in kept.select("seq").collect()) == sorted(seqs)


def _batch(spark, rows):
    cols = ["preset", "rec_date", "date", "quote", "signal", "seq", "close", "volume", "chg_d_pct", "chg_w_pct",
            "chg_m_pct", "breakout_l", "breakout_h", "nday_drawdown_pct", "max_drawdown_pct"]
    schema = ("preset string, rec_date date, date date, quote string, signal string, seq long, close double, "
              "volume double, chg_d_pct double, chg_w_pct double, chg_m_pct double, breakout_l double, "
              "breakout_h double, nday_drawdown_pct double, max_drawdown_pct double")
    return spark.createDataFrame(rows, schema).select(*cols)


def _subs(spark, limits):
    # made-up subscribers for the test
    rows = [(f"u{n}", "p", f"token-{n}", True, True, True, True, n, None) for n in limits]
    return spark.createDataFrame(
        rows, "id_name string, preset string, recipient string, active boolean, realtime boolean, "
        "message boolean, image boolean, send_limit int, last_sent timestamp_ntz",
    )


def test_report_has_one_digest_per_active_subscriber(spark, sf001):
    out = reports.subscriber_report(spark, sf001)
    active = reports.subscriber_refresh(spark, sf001).where("active").count()
    assert out.where("kind = 'digest'").count() == active
    keys = out.select("id_name", "seq")
    assert keys.count() == keys.distinct().count()


def test_last_sent_stamps_first_row_of_reported_names(spark, sf001):
    ts = dt.datetime(2027, 1, 1, 18, 0)
    out = reports.subscriber_last_sent_update(spark, sf001, ts)
    sheet = Tables(spark, sf001).subscribers
    assert out.count() == sheet.count()
    stamped = out.where(F.col("last_sent") == F.lit(ts)).select("id_name").collect()
    active = {r[0] for r in reports.subscriber_refresh(spark, sf001).where("active").collect()}
    assert sorted(r[0] for r in stamped) == sorted(active)
