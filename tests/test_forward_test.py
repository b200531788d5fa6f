"""The forward test against equity curves of the same settings written out as presets."""

import itertools

import pytest

from tradewind.operators import backtest as BT
from tradewind.operators.bars import clean_bars
from tradewind.operators.forward_test import forward_test
from tradewind.operators.indicators import Preset, load_presets
from tradewind.sources.tables import Tables


def quarter_number(day):
    return day.year * 4 + (day.month - 1) // 3


def test_quarters_equal_the_sums_of_equity_curves(spark, sf001):
    t = Tables(spark, sf001)
    presets, bars = load_presets(t.presets)[:2], clean_bars(t.daily_bars)
    mixed = [
        Preset(f"{a.preset}|{b.preset}|{c.preset}", a.value, a.price_min, a.price_max, a.sma_s, a.sma_l,
               b.breakout_h, b.breakout_l, c.sto_fast, c.sto_slow) for a, b, c in itertools.product(presets, repeat=3)]
    sums = {}
    for r in BT.equity_curve(BT.strategy_backtest(bars, mixed)).collect():
        total = sums.setdefault(r["preset"], {}).setdefault(quarter_number(r["date"]), [0.0, 0.0])
        total[0] += r["day_pct"]
        total[1] += r["market_day_pct"]
    want = {}
    for name, quarters in sums.items():
        for q, (earned, market) in quarters.items():
            before = [quarters[p][0] for p in range(q - 4, q) if p in quarters]
            if before:
                want[q, name] = (sum(before), earned, market)
    rows = forward_test(bars, presets).collect()
    got = {(quarter_number(r["quarter"]), "|".join(r[1:4])): (r["past_pct"], r["next_pct"], r["market_pct"]) for r in rows}
    assert want and got.keys() == want.keys() and len(rows) == len(got)
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures, abs=1e-7), key
    for quarter in {r["quarter"] for r in rows}:
        ranked = sorted((r for r in rows if r["quarter"] == quarter), key=lambda r: (-round(r["past_pct"], 6), *r[1:4]))
        assert [r["past_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    with pytest.raises(ValueError):
        forward_test(bars, [])
