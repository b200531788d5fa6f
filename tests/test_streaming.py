"""Streams equal their batch forms however the polls are cut into files, ordered and restarted."""

import os
import tempfile
from pathlib import Path

import pytest

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import diff, duck
from tradewind.plans import intraday as P
from tradewind.streaming import intraday as ST

PARTS = 3


def _split_ticks(source: str, order: str) -> tuple[str, list[str]]:
    """quote_ticks as several files, oldest first, newest first or interleaved; the other tables are linked."""
    folder = tempfile.mkdtemp(prefix="stream-test-")
    table = pq.read_table(os.path.join(source, "quote_ticks.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    step = -(-table.num_rows // PARTS)
    parts = [table.slice(i * step, step) for i in range(PARTS)]
    if order == "interleaved":
        parts = [table.take(list(range(i, table.num_rows, PARTS))) for i in range(PARTS)]
    if order == "reversed":
        parts.reverse()
    paths = []
    for i, part in enumerate(parts):
        paths.append(os.path.join(folder, f"quote_ticks_{i:03d}.parquet"))
        pq.write_table(part, paths[-1])
        os.utime(paths[-1], (1_700_000_000 + 60 * i,) * 2)  # file streams read the oldest file first
    for name in ("signal_log", "tick_log", "subscribers", "presets"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder, paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("order", ["ordered", "interleaved", "reversed"])
def test_alerts_equal_the_batch_after_a_restart(spark, sf001, order):
    folder, paths = _split_ticks(sf001, order)
    out = tempfile.mkdtemp(prefix="stream-out-")
    os.rename(paths[-1], paths[-1] + ".hold")
    ST.intraday_alert_stream(spark, folder, out, files_per_trigger=1, range_size=20_000)
    os.rename(paths[-1] + ".hold", paths[-1])
    got = ST.intraday_alert_stream(spark, folder, out, files_per_trigger=1, range_size=20_000)
    want = P.routed_messages(spark, sf001)
    assert _rows(got, want.columns) == _rows(want, want.columns) and got.count() > 0
    outbox = spark.read.parquet(os.path.join(out, "outbox"))
    assert outbox.count() == outbox.dropDuplicates(ST.MESSAGE_KEY).count()


def test_record_stream_equals_batch_tick_log(spark, sf001):
    got = ST.intraday_record_stream(spark, sf001)
    want = P.tick_log_merge(spark, sf001)
    assert _rows(got, got.columns) == _rows(want.select(*got.columns), got.columns)


def test_later_polls_do_not_reread_earlier_ranges(spark, sf001):
    folder, paths = _split_ticks(sf001, "ordered")
    out = tempfile.mkdtemp(prefix="stream-out-")
    os.rename(paths[-1], paths[-1] + ".hold")
    ST.intraday_alert_stream(spark, folder, out, range_size=5_000)
    # earlier ranges can no longer be read; the last two may take late polls
    ranges = sorted(Path(out, "polls").glob("range=*"), key=lambda p: int(p.name.split("=")[1]))
    assert len(ranges) > 4
    for file in (f for r in ranges[:-2] for f in r.glob("*.parquet")):
        file.write_bytes(b"unreadable")
        file.with_name(f".{file.name}.crc").unlink()
    os.rename(paths[-1] + ".hold", paths[-1])
    got = ST.intraday_alert_stream(spark, folder, out, range_size=5_000)
    want = P.routed_messages(spark, sf001)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_another_watchlist_starts_from_the_stored_polls(spark, sf001):
    folder, _ = _split_ticks(sf001, "ordered")
    out = tempfile.mkdtemp(prefix="stream-out-")
    ST.intraday_record_stream(spark, folder, out)
    log = pq.read_table(os.path.join(sf001, "signal_log.parquet"))
    os.unlink(os.path.join(folder, "signal_log.parquet"))
    newest = pc.max(log["rec_date"])
    pq.write_table(log.filter(pc.less(log["rec_date"], newest)), os.path.join(folder, "signal_log.parquet"))
    got = ST.intraday_record_stream(spark, folder, out)
    os.symlink(os.path.join(sf001, "quote_ticks.parquet"), os.path.join(folder, "quote_ticks.parquet"))
    want = P.tick_log_merge(spark, folder)
    assert _rows(got, got.columns) == _rows(want.select(*got.columns), got.columns)


MINUTES_SQL = """
WITH t AS (SELECT DISTINCT * FROM quote_ticks),
k AS (SELECT *, CAST(ts AS DATE) AS day, hour(ts) AS h, minute(ts) AS m,
  row_number() OVER (PARTITION BY quote, CAST(ts AS DATE), hour(ts), minute(ts) ORDER BY ts DESC, seq DESC) AS rn,
  count(DISTINCT seq) OVER (PARTITION BY quote, CAST(ts AS DATE), hour(ts), minute(ts)) AS n_polls FROM t)
SELECT quote, day, h AS hour, m AS minute, seq, ts, last, high, low, volume, value, n_polls FROM k WHERE rn = 1
"""


def test_minutes_count_polls_that_arrive_last(spark, sf001):
    folder, _ = _split_ticks(sf001, "reversed")
    got = ST.tick_minute_stream(spark, folder, files_per_trigger=1).toPandas()
    want = duck(sf001, MINUTES_SQL)
    problems = diff(got, want, list(got.columns))
    assert not problems, problems
