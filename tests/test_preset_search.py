"""The preset search against plain backtests of mixed presets; the equity curve by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from test_indicators import bars_frame
from tradewind.operators import backtest as BT
from tradewind.operators.bars import clean_bars
from tradewind.operators.indicators import Preset, load_presets
from tradewind.operators.preset_search import search_presets
from tradewind.sources.tables import Tables


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_settings_equal_backtests_of_mixed_presets(spark, request, folder_fixture):
    t = Tables(spark, request.getfixturevalue(folder_fixture))
    presets, bars = load_presets(t.presets), clean_bars(t.daily_bars)
    mixes = [(a, b, c) for a in range(len(presets)) for b in range(len(presets)) for c in range(len(presets)) if (a + 2 * b + 3 * c) % 9 == 0]
    mixed = [
        Preset(f"{presets[a].preset}|{presets[b].preset}|{presets[c].preset}", presets[a].value, presets[a].price_min,
               presets[a].price_max, presets[a].sma_s, presets[a].sma_l, presets[b].breakout_h, presets[b].breakout_l,
               presets[c].sto_fast, presets[c].sto_slow) for a, b, c in mixes]
    summary = BT.backtest_summary(BT.strategy_backtest(bars, mixed)).dropna(subset=["strategy_lag1_pct", "hold_pct"])
    better = F.avg((F.col("strategy_lag1_pct") > F.col("hold_pct")).cast("double"))
    want = {r[0]: tuple(r)[1:] for r in summary.groupBy("preset").agg(
        F.count(F.lit(1)), F.avg("strategy_lag1_pct"), F.avg("hold_pct"), better).collect()}
    rows = search_presets(bars, presets).collect()
    got = {f"{r[0]}|{r[1]}|{r[2]}": tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == len(presets) ** 3 and want
    for name, figures in want.items():
        assert got[name] == pytest.approx(figures, rel=1e-12), name


def test_windows_grow_with_the_presets_and_not_their_mixes(spark):
    bars = bars_frame(spark, [(10, 12, 9, 10, 1000)] * 3)

    spark.conf.set("spark.sql.debug.maxToStringFields", 100_000)  # the whole plan as text

    def windows(n):
        presets = [Preset(f"p{i}", 0.0, 0.0, 9.0, 3 + i, 20 + i, 30 + i, 10 + i, 40 + i, 3) for i in range(n)]
        plan = search_presets(bars, presets)._jdf.queryExecution().optimizedPlan().toString()
        return len(re.findall(r"windowspecdefinition", plan))

    two, four, six = windows(2), windows(4), windows(6)
    assert 0 < six - four == four - two


def test_equity_curve_of_a_quote_that_skips_days(spark):
    rows = [
        ("p", "A", 1, 10.0, "Entry"), ("p", "A", 2, 11.0, "Exit"), ("p", "A", 3, 12.1, None), ("p", "A", 4, 12.1, "Entry"),
        ("p", "B", 1, 50.0, "Entry"), ("p", "B", 4, 40.0, "Entry"), ("p", "Z", 2, 0.0, "Entry"), ("p", "Z", 3, 5.0, "Entry"),
    ]
    table = spark.createDataFrame([(p, q, dt.date(2024, 1, d), c, s) for p, q, d, c, s in rows],
                                  "preset string, quote string, date date, close double, signal string")
    found = {r["date"].day: tuple(r)[2:] for r in BT.equity_curve(table).collect()}
    # day 3: A left at day 2 and Z's earlier close was 0; day 4: only B, bought on day 1, is held
    assert found == {
        2: pytest.approx((1, 1, 10.0, 10.0, 10.0, 10.0)), 3: pytest.approx((1, 0, 0.0, 10.0, 10.0, 20.0)),
        4: pytest.approx((2, 1, -20.0, -10.0, -10.0, 10.0))}
