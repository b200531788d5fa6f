"""Jobs of several stored stages: catch-up of missed runs, the whole evening, price files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff
from tradewind.functions.numbering import number_in_order
from tradewind.operators import backtest as BT
from tradewind.operators import screening as S
from tradewind.operators.bars import clean_bars
from tradewind.operators.indicators import load_presets
from tradewind.plans import backtest, daily, evening
from tradewind.sources import sinks
from tradewind.sources.csv_bars import read_bars_csv, write_bars_csv
from tradewind.sources.tables import SIGNAL_LOG_COLUMNS, Tables

KEY = ("date", "quote", "preset")


def log_rows(df):
    return sorted(map(tuple, df.select(*KEY, "rec_date", "seq", "signal", "close", "atr_pct").collect()), key=str)


def test_catch_up_folds_the_missed_runs_and_resumes_after_a_break(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    log = {}
    for r in sorted(t.signal_log.collect(), key=lambda r: r["seq"]):
        log[tuple(r[c] for c in KEY)] = r.asDict()
    last = max(r["rec_date"] for r in log.values())
    missed = sorted(r[0] for r in t.daily_bars.select("date").distinct().where(F.col("date") > F.lit(last)).collect())
    screens = S.rank_signals(daily.screens_of(t.daily_bars, load_presets(t.presets), missed)).collect()
    for day in missed:
        base = max(r["seq"] for r in log.values())
        for r in (r for r in screens if r["rec_date"] == day):
            log[tuple(r[c] for c in KEY)] = {**r.asDict(), "seq": base + r["seq"]}
    want = spark.createDataFrame([tuple(r[c] for c in SIGNAL_LOG_COLUMNS) for r in log.values()], t.signal_log.select(*SIGNAL_LOG_COLUMNS).schema)

    base, write, written = tempfile.mkdtemp(prefix="catch-up-"), sinks.write_version, []

    def breaks(df, path, *more):
        written.append(path)
        if len(written) == 6:
            raise OSError("the disk is full")
        return write(df, path, *more)

    monkeypatch.setattr(sinks, "write_version", breaks)
    with pytest.raises(OSError):
        evening.signal_log_catch_up(spark, sf001, base)
    assert len(missed) > 4
    got = evening.signal_log_catch_up(spark, sf001, base)
    assert log_rows(got) == log_rows(want)
    n = len(written)
    assert log_rows(evening.signal_log_catch_up(spark, sf001, base)) == log_rows(want) and len(written) == n


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_price_files_lose_nothing(spark, request, folder_fixture):
    t = Tables(spark, request.getfixturevalue(folder_fixture))
    files = os.path.join(tempfile.mkdtemp(prefix="files-"), "bars")
    bars, presets = clean_bars(t.daily_bars), load_presets(t.presets)
    write_bars_csv(bars, files)
    names = [n for n in os.listdir(files) if not n.startswith(".")]
    assert sorted(names) == sorted(f"{r[0]}.BK.csv" for r in bars.select("quote").distinct().collect())
    with open(os.path.join(files, names[0])) as file:
        assert file.readline() == "Date,Open,High,Low,Close,Adj Close,Volume\n"
    back = read_bars_csv(spark, files)
    assert back.count() == bars.count() and back.exceptAll(bars.select(*back.columns)).isEmpty()
    got = backtest.price_file_report(spark, files, t.presets).toPandas()
    day = S.greatest_date(bars)
    screen = S.screen_rows(S.snapshot_indicators(bars, presets, day), F.lit(day))
    past = BT.backtest_summary(BT.strategy_backtest(bars, presets)).drop("first_date", "last_date", "last_close")
    want = screen.join(past, ["preset", "quote"], "left").toPandas()
    problems = diff(got, want, list(got.columns))
    assert len(got) and not problems, problems


def test_numbering_over_many_partitions(spark):
    rows = [(dt.date(2024, 1, 1 + i % 3), (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "run date, score int, i int").repartition(7)
    found = number_in_order(df, "run", [F.col("score").desc(), F.col("i").asc()]).collect()
    for run in {r["run"] for r in found}:
        mine = sorted((r for r in found if r["run"] == run), key=lambda r: (-r["score"], r["i"]))
        assert [r["seq"] for r in mine] == list(range(1, len(mine) + 1))
    assert number_in_order(df.limit(0), "run", [F.col("i").asc()]).count() == 0
