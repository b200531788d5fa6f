"""Plan shape: pruned scans, no Python in batch operators, partitioned windows."""

import pytest

from tradewind.plans import backtest, daily, intraday, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = {
    "daily_screen": daily.daily_screen,
    "indicator_frame": daily.indicator_frame,
    "strategy_backtest": backtest.strategy_backtest,
    "alert_latch": intraday.alert_latch,
    "tick_log_merge": intraday.tick_log_merge,
    "subscriber_report": reports.subscriber_report,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_evaluation_in_batch_plans(spark, sf001, name):
    plan = _plan(BATCH[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["daily_screen", "strategy_backtest"])
def test_bar_windows_are_partitioned_by_symbol(spark, sf001, name):
    plan = _plan(BATCH[name](spark, sf001))
    assert "hashpartitioning(quote" in plan
    assert "SinglePartition" not in plan


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_watchlist_scan_prunes_log_columns(spark, sf001):
    text = _formatted(intraday.watchlist(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("gl_ratio_avg" not in line and "atr_pct" not in line for line in schema)


def test_tick_scan_prunes_columns(spark, sf001):
    text = _formatted(intraday.hot_symbols_approx(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp_ntz,quote:string>" in text
