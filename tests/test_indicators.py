"""Hand-worked indicator values and warm-up edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewind.functions.numeric import r2
from tradewind.operators import screening as S
from tradewind.operators.indicators import Preset, indicators_long

BAR_SCHEMA = (
    "quote string, date date, open double, high double, low double, close double, "
    "adj_close double, volume double"
)
SIX_BARS = [
    (10, 11, 9, 10, 1000000), (10, 12, 10, 11, 2000000), (11, 12, 10, 10, 1500000),
    (10, 13, 10, 12, 3000000), (12, 14, 11, 13, 2500000), (13, 15, 12, 14, 4000000),
]
SMALL = Preset("small", 0.0, 0.0, 1000.0, sma_s=2, sma_l=3, breakout_h=3, breakout_l=2, sto_fast=3, sto_slow=2)


def bars_frame(spark, rows, quote="T", start=dt.date(2024, 1, 1)):
    data = [
        (quote, start + dt.timedelta(days=i), *(None if v is None else float(v) for v in (o, h, l, c, c, v_)))
        for i, (o, h, l, c, v_) in enumerate(rows)
    ]
    return spark.createDataFrame(data, BAR_SCHEMA)


def test_hand_worked_bar(spark):
    out = indicators_long(bars_frame(spark, SIX_BARS), [SMALL])
    row = out.orderBy(F.col("date").desc()).first().asDict()
    expected = {
        "value_m": 56.0, "chg_d_pct": 7.69, "chg_w_pct": 40.0, "chg_m_pct": None,
        "sto_k": 77.5, "sto_d": 74.17,
        "volume_sma_s": 3250000.0, "volume_sma_l": None, "volume_break_h": 4000000.0,
        "breakout_l": 11.0, "breakout_ml": 12.0, "breakout_m": 13.0, "breakout_mh": 14.0, "breakout_h": 15.0,
        "sma_s": 13.5, "sma_l": 13.0, "gain": 0.272727, "loss": 0.066667,
        "gl_ratio": 4.15, "gl_ratio_slow": 2.78, "gl_ratio_avg": 2.3075,
        "drawdown_pct": 20.0, "nday_drawdown_pct": 23.1, "max_drawdown_pct": 23.08,
        "nday_range_pct": 21.4, "atr_pct": 22.5,
    }
    for name, value in expected.items():
        if value is None:
            assert row[name] is None, name
        else:
            assert row[name] == pytest.approx(value, abs=1e-9), name
    scored = S.with_conditions(out.orderBy(F.col("date").desc()).limit(1))
    assert scored.first()["buy_score"] == 4


def test_round_half_even_on_the_computed_value(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [0.12, 0.55, 1.01]


def _screen_rows(spark, n_bars):
    rows = [(10 + i % 3, 12 + i % 3, 9 + i % 3, 10 + (i % 5) * 0.5, 1000000 + i) for i in range(n_bars)]
    ind = S.snapshot_indicators(bars_frame(spark, rows), [SMALL])
    return S.screen_rows(ind, F.lit(dt.date(2030, 1, 1))), S.short_history(ind)


def test_twenty_bars_are_rejected_and_twenty_one_screened(spark):
    screen20, rejects20 = _screen_rows(spark, 20)
    assert screen20.count() == 0 and rejects20.count() == 1
    _, rejects21 = _screen_rows(spark, 21)
    assert rejects21.count() == 0


def test_flat_prices_give_null_stochastic_and_ratio(spark):
    rows = [(10, 10, 10, 10, 1000)] * 12
    last = indicators_long(bars_frame(spark, rows), [SMALL]).orderBy(F.col("date").desc()).first()
    assert last["sto_k"] is None and last["sto_d"] is None and last["gl_ratio"] is None


def test_rising_closes_at_the_high_give_zero_ratio(spark):
    rows = [(10 + i, 10 + i, 9 + i, 10 + i, 1000) for i in range(12)]
    last = indicators_long(bars_frame(spark, rows), [SMALL]).orderBy(F.col("date").desc()).first()
    assert last["gl_ratio"] == 0.0


def test_one_null_close_nulls_every_frame_holding_it(spark):
    rows = [(10, 11, 9, 10 + (i % 2), 1000) for i in range(10)]
    rows[7] = (10, 11, 9, None, 1000)
    out = indicators_long(bars_frame(spark, rows), [SMALL]).orderBy("date").collect()
    assert out[7]["sma_s"] is None and out[8]["sma_s"] is None and out[9]["sma_s"] is not None
    assert out[9]["sma_l"] is None


def test_close_equal_to_a_price_bound_is_ineligible(spark):
    bound = Preset("bound", 0.0, 0.0, 11.0, sma_s=2, sma_l=3, breakout_h=3, breakout_l=2, sto_fast=3, sto_slow=2)
    rows = [(9, 10, 8, 9, 1000)] * 25 + [(10, 11, 10, 11, 1000)]
    ind = S.snapshot_indicators(bars_frame(spark, rows), [bound])
    assert S.screen_rows(ind, F.lit(dt.date(2030, 1, 1))).count() == 0


def test_symbols_do_not_affect_each_other(spark):
    a = bars_frame(spark, SIX_BARS * 4, quote="A")
    b = bars_frame(spark, [(o + 1, h + 2, l, c + 1, v * 2) for o, h, l, c, v in SIX_BARS * 4], quote="B")
    alone = indicators_long(a, [SMALL]).drop("volume_avg").collect()
    together = indicators_long(a.unionByName(b), [SMALL]).where("quote = 'A'").drop("volume_avg").collect()
    assert sorted(alone, key=_by_date) == sorted(together, key=_by_date)


def _by_date(row):
    return row["date"]
