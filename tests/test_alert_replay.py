"""The replay of stored polls against a plain walk through them, poll by poll."""

import tempfile

import pytest

from tradewind.operators import intraday as I
from tradewind.plans import daily, intraday
from tradewind.sources.sinks import latest_version
from tradewind.sources.tables import Tables


def watched(log, screens, known, day):
    """{(quote, preset): levels} of one day, and the run they come from."""
    before = [d for d in known if d < day]
    if not before:
        return {}, None
    run = max(before)
    if not any(r["rec_date"] == run for r in log):
        return {(r["quote"], r["preset"]): r for r in screens if r["rec_date"] == run and r["signal"] == "Entry"}, run
    newest = {}
    for r in (r for r in log if r["rec_date"] <= run):
        key = r["date"], r["quote"], r["preset"]
        if key not in newest or r["seq"] > newest[key]["seq"]:
            newest[key] = r
    batch = sorted((r for r in newest.values() if r["rec_date"] == run and r["signal"] == "Entry"), key=lambda r: r["seq"])
    return {(r["quote"], r["preset"]): r for r in batch}, run


def signal_of(poll, levels):
    last, low, bottom = poll["last"], poll["low"], levels["breakout_l"]
    if last == 0:
        return None
    if last < bottom:
        return "Exit"
    if bottom < last < levels["breakout_ml"] or low < bottom < last or last > levels["breakout_mh"]:
        return "Entry"
    return None


@pytest.mark.parametrize("bucket_size", [1_000_000, 4_000])
def test_replay_matches_a_plain_walk(spark, sf001, bucket_size):
    t = Tables(spark, sf001)
    log, screens = t.signal_log.collect(), daily.screen_backfill(spark, sf001, 30).collect()
    known = {r["rec_date"] for r in log} | {r[0] for r in t.daily_bars.select("date").distinct().collect()}
    polls = sorted(I.session_filter(t.quote_ticks).collect(), key=lambda p: p["seq"])
    lists = {day: watched(log, screens, known, day) for day in {p["ts"].date() for p in polls}}
    assert len({run in {r["rec_date"] for r in log} for _, run in lists.values()}) == 2  # logged and screened days
    flags = {}
    for r in sorted(t.tick_log.collect(), key=lambda r: (r["ts"], r["seq"])):
        flags[r["quote"], r["preset"]] = [r["send_buy"] == "yes", r["send_sell"] == "yes"]
    latest, want = {}, []
    for p in polls:
        on_list, run = lists[p["ts"].date()]
        for key, levels in on_list.items():
            if key[0] != p["quote"]:
                continue
            late = key in latest and p["ts"] <= latest[key]
            latest[key] = max(latest.get(key, p["ts"]), p["ts"])
            signal, state = signal_of(p, levels), flags.setdefault(key, [False, True])
            if late or signal is None or state[signal == "Exit"]:
                continue
            state[:] = [signal == "Entry", signal == "Exit"]
            want.append((*key, p["seq"], run, "buy" if signal == "Entry" else "sell", p["last"], levels["breakout_l"]))
    base = tempfile.mkdtemp(prefix="replay-")
    got = intraday.alert_replay(spark, sf001, base, bucket_size)
    assert sorted(tuple(r[c] for c in ("quote", "preset", "seq", "run_date", "side", "price", "stop")) for r in got.collect()) == sorted(want)
    assert want
    stored = spark.read.parquet(latest_version(spark, base))
    for r in stored.select("quote", "preset", "send_buy", "send_sell").distinct().collect():
        assert [r["send_buy"] == "yes", r["send_sell"] == "yes"] == flags[r["quote"], r["preset"]]


def test_outcomes_take_the_next_bar(spark, sf001):
    bars = {}
    for r in sorted(daily.bar_store_dedup(spark, sf001).collect(), key=lambda r: r["date"]):
        bars.setdefault(r["quote"], []).append((r["date"], r["close"]))
    found = intraday.alert_outcomes(spark, sf001).collect()
    assert found
    for r in found:
        later = [b for b in bars.get(r["quote"], []) if b[0] > r["ts"].date()]
        assert (r["next_date"], r["next_close"]) == (later[0] if later else (None, None))
