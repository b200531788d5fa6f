"""Walk-forward backtest: brute-force slices, returns and row-count edges."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.operators import backtest as BT
from tradewind.operators.bars import clean_bars
from tradewind.operators.indicators import Preset, indicators_long, load_presets
from tradewind.sources.tables import BAR_COLUMNS, Tables
from test_indicators import SMALL, bars_frame


def test_returns_hand_worked(spark):
    closes = [10.0, 11.0, 13.0, 12.0, 9.0]
    raw = [None, "Entry", None, "Exit", None]
    rows = [("p", "T", dt.date(2024, 1, 1 + i), c, s) for i, (c, s) in enumerate(zip(closes, raw))]
    df = spark.createDataFrame(rows, "preset string, quote string, date date, close double, raw_signal string")
    out = BT.returns(BT.carry_position(df)).orderBy("date").collect()
    assert [r["signal"] for r in out] == [None, "Entry", "Entry", "Exit", "Exit"]
    assert [r["hold_pct"] for r in out] == [0.0, 10.0, 30.0, 20.0, -10.0]
    assert [r["strategy_pct"] for r in out] == [0.0, 10.0, 30.0, 30.0, 30.0]
    assert [r["strategy_lag1_pct"] for r in out] == [0.0, 0.0, 20.0, 10.0, 10.0]


def test_entry_on_the_first_row_earns_nothing_that_day(spark):
    rows = [("p", "T", dt.date(2024, 1, 1 + i), c, "Entry") for i, c in enumerate([10.0, 12.0])]
    df = spark.createDataFrame(rows, "preset string, quote string, date date, close double, raw_signal string")
    out = BT.returns(BT.carry_position(df)).orderBy("date").collect()
    assert [r["strategy_pct"] for r in out] == [0.0, 20.0]


@pytest.mark.parametrize("n_bars,expected", [(100, 0), (101, 1), (102, 2)])
def test_evaluated_rows(spark, n_bars, expected):
    rows = [(10 + i % 4, 12 + i % 4, 9 + i % 4, 10 + i % 7, 1000 + i) for i in range(n_bars)]
    assert BT.walk_forward(bars_frame(spark, rows), [SMALL]).count() == expected


def test_walk_forward_equals_each_slice_recomputed(spark, sf001):
    t = Tables(spark, sf001)
    presets = load_presets(t.presets)
    bars = clean_bars(t.daily_bars)
    quotes = [r[0] for r in bars.groupBy("quote").count().where("count > 150").orderBy("quote").limit(2).collect()]
    bars = bars.where(F.col("quote").isin(quotes))
    got = BT.walk_forward(bars, presets).select(
        "preset", "quote", "date", "close", "value_m", *BT.WALK_COLUMNS, "close_avg"
    )
    # brute force: every slice of 100 bars recomputed on its own, newest row kept
    order = Window.partitionBy("quote").orderBy("date")
    placed = bars.withColumn("pos", F.row_number().over(order) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("quote"))
    )
    ends = placed.select("quote", F.col("pos").alias("end"), "n").where(
        (F.col("end") >= 99) & (F.col("end") <= F.col("n") - 2)
    )
    slices = placed.join(ends, "quote").where(
        (F.col("pos") <= F.col("end")) & (F.col("pos") >= F.col("end") - 99)
    )
    full = slices.groupBy("quote", "end").agg(F.count("close").alias("closes"))
    slices = slices.join(full.where("closes = 100"), ["quote", "end"], "left_semi")
    ind = indicators_long(slices.select("end", *BAR_COLUMNS), presets, partition_cols=("quote", "end"))
    newest = ind.withColumn(
        "r", F.row_number().over(Window.partitionBy("preset", "quote", "end").orderBy(F.col("date").desc()))
    ).where("r = 1")
    want = newest.select("preset", "quote", "date", "close", "value_m", *BT.WALK_COLUMNS, "close_avg")
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.collect())
    assert len(a) == len(b) and len(a) > 0
    for ra, rb in zip(a, b):
        assert ra[:3] == rb[:3]
        for x, y in zip(ra[3:], rb[3:]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12), (ra, rb)


def test_long_warmup_is_null_in_a_slice(spark):
    wide = Preset("wide", 0.0, 0.0, 1000.0, sma_s=5, sma_l=120, breakout_h=10, breakout_l=5, sto_fast=5, sto_slow=3)
    rows = [(10 + i % 4, 12 + i % 4, 9 + i % 4, 10 + i % 7, 1000 + i) for i in range(200)]
    out = BT.walk_forward(bars_frame(spark, rows), [wide]).select("sma_l").distinct().collect()
    assert [r[0] for r in out] == [None]
