"""Trades, hit rates and page text on small cases worked out by hand."""

import datetime as dt
from tradewind.operators.backtest import backtest_trades
from tradewind.operators.intraday import alert_outcomes

D = [dt.date(2024, 1, d) for d in range(1, 9)]


def test_trades_are_unbroken_runs_of_entry(spark):
    signals = ["Exit", "Entry", "Entry", "Exit", "Entry", "Exit", "Exit", "Entry"]
    closes = [10.0, 20.0, 25.0, 30.0, 40.0, 30.0, 5.0, 8.0]
    rows = [("p", "Q", d, i + 1, c, s) for i, (d, c, s) in enumerate(zip(D, closes, signals))]
    trades = backtest_trades(spark.createDataFrame(rows, "preset string, quote string, date date, day int, close double, signal string"))
    assert sorted(tuple(r)[2:] for r in trades.collect()) == [
        (D[1], D[3], 2, 20.0, 30.0, 50.0), (D[4], D[5], 1, 40.0, 30.0, -25.0), (D[7], None, 0, 8.0, 8.0, 0.0)]


def test_alert_outcomes_use_the_last_trade_and_the_next_bar(spark):
    at = [dt.datetime(2024, 1, 2, 10, m) for m in range(3)]
    alerts = spark.createDataFrame([("Q", "p", 1, at[0], "buy", 10.0, 9.0)],
                                   "quote string, preset string, seq long, ts timestamp_ntz, side string, price double, stop double")
    ticks = spark.createDataFrame([("Q", 1, at[0], 10.0), ("Q", 2, at[1], 12.0), ("Q", 3, at[2], 0.0)],
                                  "quote string, seq long, ts timestamp_ntz, last double")
    bars = spark.createDataFrame([("Q", D[1], 11.0), ("Q", D[3], 9.0), ("Q", D[4], 50.0)], "quote string, date date, close double")
    row = alert_outcomes(alerts, ticks, bars).first()
    assert (row["day_last"], row["day_move_pct"], row["next_date"], row["next_move_pct"]) == (12.0, 20.0, D[3], -10.0)
