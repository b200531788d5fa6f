"""Intraday latch: the hand-worked case, a brute-force replay, sessions and messages."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradewind.operators import intraday as I
from tradewind.plans import intraday as P
from tradewind.sources.tables import Tables

SIG_SCHEMA = (
    "seq long, preset string, quote string, ts timestamp_ntz, last double, low double, "
    "breakout_l double, breakout_ml double, breakout_mh double"
)
HAND = [(13, 12.5), (11.5, 11.5), (14.5, 11.5), (11, 11), (10.5, 10.5), (10, 10), (13, 10), (0, 10)]


def _hand_signals(spark):
    t0 = dt.datetime(2026, 12, 15, 10, 0)
    rows = [
        (i + 1, "p", "T", t0 + dt.timedelta(minutes=i), float(last), float(low), 11.0, 12.0, 14.0)
        for i, (last, low) in enumerate(HAND)
    ]
    return I.with_signal(spark.createDataFrame(rows, SIG_SCHEMA))


def test_hand_worked_latch(spark):
    signals = _hand_signals(spark)
    assert [r["signal"] for r in signals.orderBy("seq").collect()] == [
        None, "Entry", "Entry", None, "Exit", "Exit", "Entry", None
    ]
    flat = spark.createDataFrame([("T", "p", False, True)], "quote string, preset string, send_buy boolean, send_sell boolean")
    alerts = I.alert_latch(signals, flat, bucket_size=3).orderBy("seq").collect()
    assert [(a["seq"], a["side"]) for a in alerts] == [(2, "buy"), (5, "sell"), (7, "buy")]
    texts = [r["text"] for r in I.alert_latch(signals, flat).select(I.alert_text().alias("text")).collect()]
    assert "Buy    T    11.5\nCut Loss    11.0 (▽4.35%)" in texts
    assert "Buy    T    13.0\nCut Loss    11.0 (▽15.38%)" in texts
    assert "Sell    T    10.5" in texts


def test_exit_on_an_unseen_key_gives_nothing(spark):
    rows = [(1, "p", "T", dt.datetime(2026, 12, 15, 10, 0), 10.0, 10.0, 11.0, 12.0, 14.0)]
    signals = I.with_signal(spark.createDataFrame(rows, SIG_SCHEMA))
    flat = spark.createDataFrame([("T", "p", False, True)], "quote string, preset string, send_buy boolean, send_sell boolean")
    assert I.alert_latch(signals, flat).count() == 0


def replay(signals, states):
    """Brute force: fold each key's ticks in seq order through the latch."""
    by_key = defaultdict(list)
    for r in signals:
        by_key[(r["quote"], r["preset"])].append(r)
    out = []
    for key, rows in by_key.items():
        buy, sell = states[key]
        max_ts = None
        for r in sorted(rows, key=lambda x: x["seq"]):
            late = max_ts is not None and r["ts"] <= max_ts
            max_ts = r["ts"] if max_ts is None else max(max_ts, r["ts"])
            if late:
                continue
            if r["signal"] == "Entry" and not buy:
                buy, sell = True, False
                out.append((key[0], key[1], r["seq"], "buy"))
            elif r["signal"] == "Exit" and not sell:
                buy, sell = False, True
                out.append((key[0], key[1], r["seq"], "sell"))
    return sorted(out)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("bucket", [700, 1_000_000])
def test_latch_equals_replay(spark, request, folder_fixture, bucket):
    folder = request.getfixturevalue(folder_fixture)
    signals = P._signals(spark, folder).collect()
    states = {(r["quote"], r["preset"]): (r["send_buy"], r["send_sell"]) for r in P.latch_state(spark, folder).collect()}
    got = sorted(
        (r["quote"], r["preset"], r["seq"], r["side"]) for r in P.alert_latch(spark, folder, bucket).collect()
    )
    assert got == replay(signals, states)
    assert len(got) > 0


def test_alerts_alternate_per_key(spark, sf001):
    rows = P.alert_latch(spark, sf001).orderBy("quote", "preset", "seq").collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r["quote"], r["preset"])].append(r["side"])
    for sides in by_key.values():
        assert all(a != b for a, b in zip(sides, sides[1:]))


def test_session_edges(spark):
    stamps = [
        dt.datetime(2026, 12, 15, 9, 44, 59), dt.datetime(2026, 12, 15, 9, 45, 0),
        dt.datetime(2026, 12, 15, 12, 45, 59), dt.datetime(2026, 12, 15, 12, 46, 0),
        dt.datetime(2026, 12, 19, 10, 0, 0),  # a Saturday
    ]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    assert [r[0] for r in df.select(I.in_session("ts")).collect()] == [False, True, True, False, False]


def test_tick_log_merge_keeps_one_row_per_minute(spark, sf001):
    merged = P.tick_log_merge(spark, sf001)
    keys = merged.select("quote", "preset", F.to_date("ts"), F.hour("ts"), F.minute("ts"))
    assert keys.count() == keys.distinct().count()
    flags = merged.groupBy("quote", "preset").agg(F.countDistinct("send_buy", "send_sell").alias("n"))
    assert flags.where("n > 1").count() == 0


def test_latch_state_defaults_to_flat(spark, sf001):
    t = Tables(spark, sf001)
    watch = I.watchlist(t.signal_log)
    empty_log = t.tick_log.limit(0)
    state = I.latch_state(empty_log, watch).collect()
    assert state and all(not r["send_buy"] and r["send_sell"] for r in state)
