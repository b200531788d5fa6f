"""Each query against its DuckDB formulation, on the regular and the odd tables."""

import pytest

from compare import diff, duck
from tradewind.plans import backtest, daily, intraday, reports
from tradewind.plans.duckdb_sql import SQL_BY_QUERY

QUERIES = {
    "bar_store_dedup": daily.bar_store_dedup,
    "trailing_bars": daily.trailing_bars,
    "traded_value": daily.traded_value,
    "price_change": daily.price_change,
    "candles": daily.candles,
    "volume_indicators": daily.volume_indicators,
    "slow_stochastic": daily.slow_stochastic,
    "price_channel": daily.price_channel,
    "moving_averages": daily.moving_averages,
    "gain_loss": daily.gain_loss,
    "drawdown": daily.drawdown,
    "range_volatility": daily.range_volatility,
    "indicator_frame": daily.indicator_frame,
    "series_stats": daily.series_stats,
    "latest_bar": daily.latest_bar,
    "eligibility_filter": daily.eligibility_filter,
    "signal_conditions": daily.signal_conditions,
    "daily_screen": daily.daily_screen,
    "daily_movers": daily.daily_movers,
    "session_filter": intraday.session_filter,
    "tick_validation": intraday.tick_validation,
    "hot_symbols_approx": intraday.hot_symbols_approx,
    "signal_log_dedup": reports.signal_log_dedup,
    "signal_log_retention": reports.signal_log_retention,
    "signal_log_latest_batch": reports.signal_log_latest_batch,
    "signal_transitions": reports.signal_transitions,
    "watchlist": intraday.watchlist,
    "subscriber_refresh": reports.subscriber_refresh,
    "subscriber_lookup": reports.subscriber_lookup,
    "subscriber_delete": reports.subscriber_delete,
    "bar_validation": daily.bar_validation,
    "support_resistance": daily.support_resistance,
    "trend_line": daily.trend_line,
    "channel_distance": daily.channel_distance,
    "regime_flags": daily.regime_flags,
    "symbol_summary": daily.symbol_summary,
    "sector_breadth": daily.sector_breadth,
    "rank_signals": daily.rank_signals,
    "latch_state": intraday.latch_state,
    "enrich_ticks": intraday.enrich_ticks,
    "tick_signal": intraday.tick_signal,
    "minute_snapshot": intraday.minute_snapshot,
    "tick_prior_check": intraday.tick_prior_check,
    "subscriber_signals": reports.subscriber_signals,
    "signal_outcomes": reports.signal_outcomes,
    "walk_forward_indicators": backtest.walk_forward_indicators,
    "backtest_signals": backtest.backtest_signals,
    "strategy_backtest": backtest.strategy_backtest,
    "backtest_summary": backtest.backtest_summary,
    "carry_position": backtest.carry_position,
    "hold_return": backtest.hold_return,
    "strategy_return": backtest.strategy_return,
    "preset_comparison": backtest.preset_comparison,
    "screen_rejects": daily.screen_rejects,
    "top_picks": reports.top_picks,
    "signal_digest": reports.signal_digest,
    "subscriber_last_sent_update": reports.subscriber_last_sent_update,
}


def test_every_statement_has_a_query():
    assert set(SQL_BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    result = QUERIES[name](spark, folder)
    expected = duck(folder, SQL_BY_QUERY[name])
    assert sorted(result.columns) == sorted(expected.columns)
    problems = diff(result.toPandas(), expected, list(result.columns))
    assert not problems, problems
