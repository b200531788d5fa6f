"""DuckDB SQL stating what the queries return, over the stored tables registered as views.

These are independent formulations used as tests of the Spark jobs: the
indicators are written with per-row window frames over bars crossed with
presets, the way a single-node engine allows, rather than with the literal
frames the Spark plans need. Rounding is half to even (``round_even``); means
of prices are exact over integer cents.
"""

from __future__ import annotations

DEDUP_BARS = """
bars AS (
  SELECT quote, date, open, high, low, close, adj_close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY quote, date ORDER BY loaded_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
)"""

SNAPSHOT_BARS = DEDUP_BARS + """,
snap AS (
  SELECT * EXCLUDE (rk), CAST(101 - rk AS INTEGER) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY date DESC) AS rk FROM bars)
  WHERE rk <= 101
)"""


def _w(n: str) -> str:
    return f"(PARTITION BY preset, quote ORDER BY date ROWS BETWEEN {n} - 1 PRECEDING AND CURRENT ROW)"


def _roll(fn: str, x: str, n: str) -> str:
    return f"CASE WHEN count({x}) OVER {_w(n)} = {n} THEN {fn}({x}) OVER {_w(n)} END"


def _r(x: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def _exact_rounded_mean(x: str, n: str, scale: int) -> str:
    units = f"CAST(round({x} * {scale}.0) AS BIGINT)"
    total = f"CASE WHEN count({x}) OVER {_w(n)} = {n} THEN sum({units}) OVER {_w(n)} END"
    return f"(round_even(CAST({total} AS DOUBLE) / {n}, 0) / {scale}.0)"


def _indicators(src: str) -> str:
    """CTEs computing every indicator over ``src`` (bars crossed with presets)."""
    return f""",
l1 AS (
  SELECT s.*,
    lag(close, 1) OVER (PARTITION BY preset, quote ORDER BY date) AS lag1,
    lag(close, 5) OVER (PARTITION BY preset, quote ORDER BY date) AS lag5,
    lag(close, 20) OVER (PARTITION BY preset, quote ORDER BY date) AS lag20,
    {_roll('min', 'low', 'sto_fast')} AS lo_f,
    {_roll('max', 'high', 'sto_fast')} AS hi_f,
    {_roll('max', 'high', 'p_breakout_h')} AS bh,
    {_roll('min', 'low', 'p_breakout_l')} AS bl,
    {_roll('max', 'high', 'p_breakout_l')} AS hl,
    {_exact_rounded_mean('close', 'p_sma_s', 100)} AS sma_s,
    {_exact_rounded_mean('close', 'p_sma_l', 100)} AS sma_l,
    {_roll('avg', 'volume', '2')} AS volume_sma_s,
    {_roll('max', 'volume', '5')} AS volume_break_h,
    {_r(_roll('max', '100.0 * ((high - low) / nullif(high, 0))', 'p_breakout_l'), 1)} AS nday_range_pct,
    {_r('volume / 1e6 * close', 2)} AS value_m
  FROM {src} s
),
l2 AS (
  SELECT *,
    100.0 * (close - lo_f) / nullif(hi_f - lo_f, 0) AS raw,
    close / nullif(bl, 0) - 1 AS g,
    1 - close / nullif(hl, 0) AS s_,
    100.0 * ((bh - low) / nullif(bh, 0)) AS drawdown_pct,
    {_r('(bl + bh) * 0.5', 2)} AS breakout_m
  FROM l1
),
l3 AS (
  SELECT *,
    {_roll('avg', 'raw', 'sto_slow')} AS k,
    {_roll('avg', 'g', 'p_breakout_l')} AS ag,
    {_roll('avg', 's_', 'p_breakout_l')} AS as_,
    {_roll('avg', 'volume_sma_s', '20')} AS volume_sma_l,
    {_r(_roll('max', 'drawdown_pct', 'least(p_breakout_h, 30)'), 1)} AS nday_drawdown_pct,
    {_exact_rounded_mean('nday_range_pct', 'p_breakout_h', 10)} AS atr_pct,
    lag(volume_break_h, 1) OVER (PARTITION BY preset, quote ORDER BY date) AS prev_volume_break_h
  FROM l2
),
l4 AS (
  SELECT *,
    CASE WHEN as_ = 0 THEN (CASE WHEN ag <> 0 THEN 0.0 END) ELSE {_r('ag / as_', 2)} END AS gl_ratio,
    {_roll('avg', 'k', 'sto_slow')} AS d
  FROM l3
),
ind AS (
  SELECT *,
    CASE WHEN count(gl_ratio) OVER {_w('3')} = 3
      THEN sum(CAST(round(gl_ratio * 100) AS BIGINT)) OVER {_w('3')} END AS gl_units3,
    CAST(round(gl_ratio * 100) AS BIGINT) AS gl_units,
    {_r('k', 2)} AS sto_k, {_r('d', 2)} AS sto_d,
    {_r('g', 6)} AS gain, {_r('s_', 6)} AS loss,
    {_r('(close - lag1) / nullif(lag1, 0) * 100', 2)} AS chg_d_pct,
    {_r('(close - lag5) / nullif(lag5, 0) * 100', 2)} AS chg_w_pct,
    {_r('(close - lag20) / nullif(lag20, 0) * 100', 2)} AS chg_m_pct,
    bh AS breakout_h, bl AS breakout_l,
    (breakout_m + bh) * 0.5 AS breakout_mh, (bl + breakout_m) * 0.5 AS breakout_ml
  FROM l4
),
full_ind AS (
  SELECT *, CAST(gl_units3 AS DOUBLE) / 300.0 AS gl_ratio_slow,
    avg(volume) OVER (PARTITION BY preset, quote) AS volume_avg,
    avg(gl_ratio) OVER (PARTITION BY preset, quote) AS gl_ratio_avg,
    {_r('max(drawdown_pct) OVER (PARTITION BY preset, quote)', 2)} AS max_drawdown_pct,
    CAST(sum(CAST(round(close * 100) AS BIGINT)) OVER (PARTITION BY preset, quote) AS DOUBLE)
      / (count(close) OVER (PARTITION BY preset, quote) * 100.0) AS close_avg,
    CAST(count(*) OVER (PARTITION BY preset, quote) AS INTEGER) AS n_bars
  FROM ind
)"""


CROSS_PRESETS = """
SELECT b.*, p.preset, p.value AS p_value, p.price_min AS p_price_min, p.price_max AS p_price_max,
  p.sma_s AS p_sma_s, p.sma_l AS p_sma_l, p.breakout_h AS p_breakout_h, p.breakout_l AS p_breakout_l,
  p.sto_fast, p.sto_slow
FROM {bars} b CROSS JOIN presets p"""

HISTORY_INDICATORS = "WITH" + DEDUP_BARS + ",\nsrc AS (" + CROSS_PRESETS.format(bars="bars") + "\n)" + _indicators("src")
SNAPSHOT_INDICATORS = "WITH" + SNAPSHOT_BARS + ",\nsrc AS (" + CROSS_PRESETS.format(bars="snap") + "\n)" + _indicators("src")

BAR_STORE_DEDUP_SQL = """
SELECT quote, date, open, high, low, close, adj_close, volume, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY quote, date ORDER BY loaded_at DESC) AS rn FROM daily_bars)
WHERE rn = 1
"""

TRAILING_BARS_SQL = "WITH" + SNAPSHOT_BARS + """
SELECT quote, date, day, open, high, low, close, adj_close, volume FROM snap
"""

TRADED_VALUE_SQL = "WITH" + DEDUP_BARS + f"""
SELECT quote, date, {_r('volume / 1e6 * close', 2)} AS value_m FROM bars
"""

PRICE_CHANGE_SQL = "WITH" + DEDUP_BARS + """,
l AS (SELECT quote, date, close,
  lag(close, 1) OVER (PARTITION BY quote ORDER BY date) AS l1,
  lag(close, 5) OVER (PARTITION BY quote ORDER BY date) AS l5,
  lag(close, 20) OVER (PARTITION BY quote ORDER BY date) AS l20 FROM bars)
SELECT quote, date,""" + f"""
  {_r('(close - l1) / nullif(l1, 0) * 100', 2)} AS chg_d_pct,
  {_r('(close - l5) / nullif(l5, 0) * 100', 2)} AS chg_w_pct,
  {_r('(close - l20) / nullif(l20, 0) * 100', 2)} AS chg_m_pct
FROM l
"""

CANDLES_SQL = "WITH" + DEDUP_BARS + """
SELECT quote, date,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END AS body_low,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS body_high,
  high - CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS upper_wick,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END - low AS lower_wick,
  open >= close AS is_down, close >= open AS volume_up
FROM bars
"""

VOLUME_INDICATORS_SQL = "WITH" + DEDUP_BARS + """,
v AS (SELECT quote, date,
  CASE WHEN count(volume) OVER w2 = 2 THEN avg(volume) OVER w2 END AS volume_sma_s,
  CASE WHEN count(volume) OVER w5 = 5 THEN max(volume) OVER w5 END AS volume_break_h
  FROM bars
  WINDOW w2 AS (PARTITION BY quote ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY quote ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT quote, date, volume_sma_s,
  CASE WHEN count(volume_sma_s) OVER w20 = 20 THEN avg(volume_sma_s) OVER w20 END AS volume_sma_l,
  volume_break_h
FROM v WINDOW w20 AS (PARTITION BY quote ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

SLOW_STOCHASTIC_SQL = HISTORY_INDICATORS + "\nSELECT preset, quote, date, sto_k, sto_d FROM full_ind\n"
PRICE_CHANNEL_SQL = HISTORY_INDICATORS + (
    "\nSELECT preset, quote, date, breakout_l, breakout_ml, breakout_m, breakout_mh, breakout_h FROM full_ind\n"
)
MOVING_AVERAGES_SQL = HISTORY_INDICATORS + "\nSELECT preset, quote, date, sma_s, sma_l FROM full_ind\n"
GAIN_LOSS_SQL = HISTORY_INDICATORS + "\nSELECT preset, quote, date, gain, loss, gl_ratio, gl_ratio_slow FROM full_ind\n"
DRAWDOWN_SQL = HISTORY_INDICATORS + "\nSELECT preset, quote, date, drawdown_pct, nday_drawdown_pct FROM full_ind\n"
RANGE_VOLATILITY_SQL = HISTORY_INDICATORS + "\nSELECT preset, quote, date, nday_range_pct, atr_pct FROM full_ind\n"

INDICATOR_COLUMNS_SQL = (
    "value_m, chg_d_pct, chg_w_pct, chg_m_pct, sto_k, sto_d, volume_sma_s, volume_sma_l, volume_break_h, "
    "volume_avg, breakout_l, breakout_h, breakout_m, breakout_mh, breakout_ml, sma_s, sma_l, gain, loss, "
    "gl_ratio, gl_ratio_slow, gl_ratio_avg, drawdown_pct, max_drawdown_pct, nday_drawdown_pct, "
    "nday_range_pct, atr_pct"
)

INDICATOR_FRAME_SQL = SNAPSHOT_INDICATORS + f"""
SELECT preset, quote, date, day, open, high, low, close, adj_close, volume, {INDICATOR_COLUMNS_SQL}
FROM full_ind
"""

SERIES_STATS_SQL = SNAPSHOT_INDICATORS + """
SELECT preset, quote, volume_avg, gl_ratio_avg, max_drawdown_pct, close_avg, n_bars FROM full_ind WHERE day = 100
"""

LATEST_BAR_SQL = SNAPSHOT_INDICATORS + """
SELECT preset, quote, date, close, volume, value_m, sma_s, sma_l, sto_k, sto_d, gl_ratio, gl_ratio_slow,
  volume_break_h, prev_volume_break_h, n_bars
FROM full_ind WHERE day = 100
"""

_CONDITIONS = """
  coalesce(sma_s > sma_l, false) AS c1, coalesce(sto_k > sto_d, false) AS c2,
  coalesce(3 * gl_units > gl_units3, false) AS c3, coalesce(volume_break_h >= prev_volume_break_h, false) AS c4,
  coalesce(sma_s < sma_l, false) AS x1, coalesce(3 * gl_units < gl_units3, false) AS x2"""

_ELIGIBLE = """
  coalesce(value_m >= p_value / 1e6, false) AND coalesce(p_price_min < close, false)
  AND coalesce(close < p_price_max, false) AND coalesce(close > close_avg, false)"""

ELIGIBILITY_FILTER_SQL = SNAPSHOT_INDICATORS + f"""
SELECT preset, quote, date, close, value_m, close_avg FROM full_ind
WHERE day = 100 AND n_bars >= 21 AND {_ELIGIBLE}
"""

SIGNAL_CONDITIONS_SQL = SNAPSHOT_INDICATORS + f""",
c AS (SELECT *, {_CONDITIONS} FROM full_ind WHERE day = 100)
SELECT preset, quote, date, c1 AND c2 AND c3 AND c4 AS entry_ok, x1 AND x2 AS exit_ok,
  CAST(c1::INT + c2::INT + c3::INT + c4::INT - x1::INT - x2::INT AS INTEGER) AS buy_score
FROM c
"""

DAILY_SCREEN_SQL = SNAPSHOT_INDICATORS + f""",
c AS (SELECT *, {_CONDITIONS} FROM full_ind WHERE day = 100 AND n_bars >= 21 AND {_ELIGIBLE})
SELECT (SELECT max(date) FROM daily_bars) AS rec_date, preset, quote, date, open, high, low, close, adj_close,
  volume, {INDICATOR_COLUMNS_SQL},
  CAST(c1::INT + c2::INT + c3::INT + c4::INT - x1::INT - x2::INT AS INTEGER) AS buy_score,
  CASE WHEN c1 AND c2 AND c3 AND c4 THEN 'Entry' WHEN x1 AND x2 THEN 'Exit' END AS signal
FROM c
"""

DAILY_MOVERS_SQL = f"""
WITH pc AS ({PRICE_CHANGE_SQL}),
ok AS (SELECT * FROM pc WHERE chg_d_pct IS NOT NULL),
g AS (SELECT date, 'gainer' AS side, CAST(row_number() OVER (PARTITION BY date ORDER BY chg_d_pct DESC, quote) AS INTEGER) AS rank, quote, chg_d_pct FROM ok),
l AS (SELECT date, 'loser' AS side, CAST(row_number() OVER (PARTITION BY date ORDER BY chg_d_pct ASC, quote) AS INTEGER) AS rank, quote, chg_d_pct FROM ok)
SELECT * FROM g WHERE rank <= 10 UNION ALL SELECT * FROM l WHERE rank <= 10
"""

SESSION_FILTER_SQL = """
SELECT seq, ts, time, hour, minute, quote, last, change, change_pct, prior, open, high, low, volume, value
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM quote_ticks)
WHERE rn = 1 AND isodow(ts) BETWEEN 1 AND 5
  AND (hour(ts) * 60 + minute(ts) BETWEEN 585 AND 765 OR hour(ts) * 60 + minute(ts) BETWEEN 855 AND 1035)
"""

TICK_VALIDATION_SQL = """
WITH d AS (
  SELECT seq, count(*) AS copies, any_value(quote) AS quote, any_value(ts) AS ts, any_value(last) AS last,
    any_value(low) AS low, bool_or(volume IS NULL OR value IS NULL) AS missing_volume
  FROM quote_ticks GROUP BY seq
)
SELECT seq, quote, ts, copies > 1 AS repeated,
  coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > ts, false) AS late,
  NOT (isodow(ts) BETWEEN 1 AND 5
    AND (hour(ts) * 60 + minute(ts) BETWEEN 585 AND 765 OR hour(ts) * 60 + minute(ts) BETWEEN 855 AND 1035)) AS out_of_session,
  coalesce(last = 0, false) AS no_trade, coalesce(low = 0, false) AS missing_low, missing_volume
FROM d
"""

HOT_SYMBOLS_SQL = """
WITH t AS (SELECT DISTINCT seq, quote, CAST(ts AS DATE) AS day FROM quote_ticks),
q AS (SELECT day, quote, count(*) AS n_polls FROM t GROUP BY day, quote),
tot AS (SELECT day, sum(n_polls) AS total FROM q GROUP BY day)
SELECT q.day, q.quote, q.n_polls, CAST(tot.total AS BIGINT) AS total FROM q JOIN tot USING (day)
WHERE q.n_polls > tot.total * 0.05
"""

LOG_DEDUP = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, quote, preset ORDER BY seq DESC) AS rn FROM signal_log)
  WHERE rn = 1
)"""

SIGNAL_LOG_COLUMNS_SQL = (
    "rec_date, date, quote, preset, open, high, low, close, adj_close, volume, " + INDICATOR_COLUMNS_SQL
    + ", buy_score, signal, seq"
)

SIGNAL_LOG_DEDUP_SQL = "WITH" + LOG_DEDUP + f"\nSELECT {SIGNAL_LOG_COLUMNS_SQL} FROM dedup\n"

SIGNAL_LOG_RETENTION_SQL = "WITH" + LOG_DEDUP + f"\nSELECT {SIGNAL_LOG_COLUMNS_SQL} FROM dedup ORDER BY seq DESC LIMIT 6000\n"

SIGNAL_LOG_LATEST_BATCH_SQL = f"""
SELECT {SIGNAL_LOG_COLUMNS_SQL} FROM signal_log WHERE rec_date = (SELECT max(rec_date) FROM signal_log)
"""

SIGNAL_TRANSITIONS_SQL = "WITH" + LOG_DEDUP + """,
p AS (SELECT quote, preset, rec_date, date, signal,
  lag(signal) OVER (PARTITION BY quote, preset ORDER BY rec_date, date, seq) AS prev_signal FROM dedup)
SELECT quote, preset, rec_date, date, prev_signal, signal FROM p WHERE signal IS DISTINCT FROM prev_signal
"""

WATCHLIST_SQL = "WITH" + LOG_DEDUP + """,
batch AS (SELECT * FROM dedup WHERE rec_date = (SELECT max(rec_date) FROM dedup) AND signal = 'Entry'),
best AS (SELECT *, row_number() OVER (PARTITION BY quote, preset ORDER BY seq DESC) AS rn FROM batch)
SELECT quote, preset, rec_date, date, close, breakout_h, breakout_l, breakout_mh, breakout_ml, seq
FROM best WHERE rn = 1
"""

_FLAG = "coalesce(lower(trim({c})) IN ('true', 'yes', 'y', '1'), false) AS {c}"

SUBSCRIBER_REFRESH_SQL = f"""
SELECT id_name, description, preset, recipient,
  {_FLAG.format(c='active')}, {_FLAG.format(c='realtime')}, {_FLAG.format(c='message')}, {_FLAG.format(c='image')},
  send_limit, last_sent
FROM (SELECT *, row_number() OVER (PARTITION BY id_name ORDER BY sheet_row DESC) AS rn FROM subscribers)
WHERE rn = 1
"""

SUBSCRIBER_LOOKUP_SQL = """
SELECT id_name, description, preset, recipient, active, realtime, message, image, send_limit, last_sent, sheet_row
FROM subscribers
WHERE id_name = (SELECT id_name FROM subscribers ORDER BY sheet_row DESC LIMIT 1)
ORDER BY sheet_row LIMIT 1
"""

SUBSCRIBER_DELETE_SQL = """
SELECT id_name, description, preset, recipient, active, realtime, message, image, send_limit, last_sent, sheet_row FROM subscribers
WHERE id_name <> (SELECT id_name FROM subscribers ORDER BY sheet_row DESC LIMIT 1)
"""

SELECT_UNIVERSE_SQL = """
SELECT DISTINCT quote FROM profiles WHERE regexp_matches(quote, '^[A-Z]')
"""

SQL_BY_QUERY = {
    "bar_store_dedup": BAR_STORE_DEDUP_SQL,
    "trailing_bars": TRAILING_BARS_SQL,
    "traded_value": TRADED_VALUE_SQL,
    "price_change": PRICE_CHANGE_SQL,
    "candles": CANDLES_SQL,
    "volume_indicators": VOLUME_INDICATORS_SQL,
    "slow_stochastic": SLOW_STOCHASTIC_SQL,
    "price_channel": PRICE_CHANNEL_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "gain_loss": GAIN_LOSS_SQL,
    "drawdown": DRAWDOWN_SQL,
    "range_volatility": RANGE_VOLATILITY_SQL,
    "indicator_frame": INDICATOR_FRAME_SQL,
    "series_stats": SERIES_STATS_SQL,
    "latest_bar": LATEST_BAR_SQL,
    "eligibility_filter": ELIGIBILITY_FILTER_SQL,
    "signal_conditions": SIGNAL_CONDITIONS_SQL,
    "daily_screen": DAILY_SCREEN_SQL,
    "daily_movers": DAILY_MOVERS_SQL,
    "session_filter": SESSION_FILTER_SQL,
    "tick_validation": TICK_VALIDATION_SQL,
    "hot_symbols_approx": HOT_SYMBOLS_SQL,
    "signal_log_dedup": SIGNAL_LOG_DEDUP_SQL,
    "signal_log_retention": SIGNAL_LOG_RETENTION_SQL,
    "signal_log_latest_batch": SIGNAL_LOG_LATEST_BATCH_SQL,
    "signal_transitions": SIGNAL_TRANSITIONS_SQL,
    "watchlist": WATCHLIST_SQL,
    "subscriber_refresh": SUBSCRIBER_REFRESH_SQL,
    "subscriber_lookup": SUBSCRIBER_LOOKUP_SQL,
    "subscriber_delete": SUBSCRIBER_DELETE_SQL,
}

BAR_VALIDATION_SQL = """
WITH g AS (
  SELECT quote, date, loaded_at, count(*) AS copies, any_value(open) AS open, any_value(high) AS high,
    any_value(low) AS low, any_value(close) AS close, any_value(volume) AS volume
  FROM daily_bars GROUP BY quote, date, loaded_at
),
f AS (
  SELECT quote, date, loaded_at, copies > 1 AS repeated,
    loaded_at < max(loaded_at) OVER (PARTITION BY quote, date) AS superseded,
    (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price,
    coalesce(high < low, false) AS inverted,
    coalesce(open < low OR open > high OR close < low OR close > high, false) AS outside,
    (volume IS NULL OR coalesce(volume = 0, false)) AS no_volume
  FROM g
)
SELECT *, NOT (superseded OR null_price OR inverted OR outside) AS valid FROM f
"""

SUPPORT_RESISTANCE_SQL = "WITH" + SNAPSHOT_BARS + """,
w AS (SELECT *, volume / nullif(max(volume) OVER (PARTITION BY quote), 0) / 8.0 AS weight FROM snap)
SELECT quote, date, 'resistance' AS kind,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS price_from,
  high AS price_to, weight FROM w
UNION ALL
SELECT quote, date, 'support' AS kind, low AS price_from,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END AS price_to, weight FROM w
"""

TREND_LINE_SQL = "WITH" + SNAPSHOT_BARS + """,
p AS (SELECT quote, date, close,
  row_number() OVER (PARTITION BY quote ORDER BY date) - 1 AS i,
  count(*) OVER (PARTITION BY quote) AS m,
  first_value(close) OVER (PARTITION BY quote ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS c_old,
  last_value(close) OVER (PARTITION BY quote ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS c_new
  FROM snap)
SELECT quote, date, CASE WHEN m = 1 THEN c_new ELSE c_old + (c_new - c_old) * i / (m - 1) END AS trend FROM p
"""

CHANNEL_DISTANCE_SQL = SNAPSHOT_INDICATORS + f"""
SELECT preset, quote, date,
  {_r('(close - breakout_l) / nullif(close, 0) * 100', 2)} AS dist_low_pct,
  {_r('(breakout_h - close) / nullif(close, 0) * 100', 2)} AS dist_high_pct
FROM full_ind WHERE day = 100
"""

REGIME_FLAGS_SQL = SNAPSHOT_INDICATORS + """
SELECT preset, quote, date, coalesce(sto_k >= sto_d, false) AS sto_up,
  coalesce(3 * gl_units >= gl_units3, false) AS gl_up, coalesce(sma_s >= sma_l, false) AS trend_up
FROM full_ind
"""

SYMBOL_SUMMARY_SQL = SNAPSHOT_INDICATORS + """,
agg AS (SELECT preset, quote, min(low) AS low_min, max(high) AS high_max FROM full_ind GROUP BY preset, quote)
SELECT f.preset, f.quote, upper(pr.name) AS name, pr.market, pr.sector, f.date AS last_date, f.close AS last_close,
  f.close_avg, a.low_min, a.high_max, f.p_value AS value, f.p_price_min AS price_min, f.p_price_max AS price_max,
  f.p_sma_s AS sma_s_len, f.p_sma_l AS sma_l_len, f.p_breakout_h AS breakout_h_len, f.p_breakout_l AS breakout_l_len,
  f.sto_fast AS sto_fast_len, f.sto_slow AS sto_slow_len,
  f.max_drawdown_pct, f.nday_drawdown_pct, f.nday_range_pct, f.atr_pct
FROM full_ind f JOIN agg a USING (preset, quote) LEFT JOIN profiles pr ON pr.quote = f.quote
WHERE f.day = 100
"""

SECTOR_BREADTH_SQL = f"""
WITH s AS ({DAILY_SCREEN_SQL})
SELECT s.preset, p.sector, count(*) FILTER (WHERE signal = 'Entry') AS n_entry,
  count(*) FILTER (WHERE signal = 'Exit') AS n_exit, count(*) FILTER (WHERE signal IS NULL) AS n_none,
  count(*) AS n_rows
FROM s LEFT JOIN profiles p USING (quote) GROUP BY s.preset, p.sector
"""

RANK_SIGNALS_SQL = f"""
WITH s AS ({DAILY_SCREEN_SQL})
SELECT rec_date, preset, quote, signal,
  row_number() OVER (ORDER BY CASE signal WHEN 'Entry' THEN 0 WHEN 'Exit' THEN 1 ELSE 2 END, preset,
    value_m DESC NULLS LAST, gl_ratio DESC NULLS LAST, buy_score DESC NULLS LAST, quote) AS seq
FROM s
"""

_WATCH = "WITH" + LOG_DEDUP + """,
batch AS (SELECT * FROM dedup WHERE rec_date = (SELECT max(rec_date) FROM dedup) AND signal = 'Entry'),
watch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote, preset ORDER BY seq DESC) AS rn FROM batch) WHERE rn = 1)"""

LATCH_STATE_SQL = _WATCH + """,
last_row AS (SELECT * FROM (SELECT quote, preset, send_buy, send_sell,
  row_number() OVER (PARTITION BY quote, preset ORDER BY ts DESC, seq DESC) AS rn FROM tick_log) WHERE rn = 1)
SELECT w.quote, w.preset, coalesce(l.send_buy = 'yes', false) AS send_buy, coalesce(l.send_sell = 'yes', true) AS send_sell
FROM watch w LEFT JOIN last_row l USING (quote, preset)
"""

_ENRICHED = _WATCH + """,
ticks AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM quote_ticks)
  WHERE rn = 1 AND isodow(ts) BETWEEN 1 AND 5
  AND (hour(ts) * 60 + minute(ts) BETWEEN 585 AND 765 OR hour(ts) * 60 + minute(ts) BETWEEN 855 AND 1035)),
enriched AS (
  SELECT t.seq, t.ts, t.time, t.hour, t.minute, t.quote, t.last, t.change, t.change_pct, t.prior, t.open, t.high,
    t.low, t.volume, t.value, w.preset, w.breakout_h, w.breakout_l, w.breakout_mh, w.breakout_ml
  FROM ticks t JOIN watch w USING (quote)),
signals AS (SELECT *, CASE WHEN last = 0 THEN NULL
  WHEN breakout_l < last AND last < breakout_ml THEN 'Entry'
  WHEN last < breakout_l THEN 'Exit'
  WHEN low < breakout_l AND breakout_l < last THEN 'Entry'
  WHEN last > breakout_mh THEN 'Entry' END AS signal FROM enriched)"""

ENRICH_TICKS_SQL = _ENRICHED + "\nSELECT * EXCLUDE (signal) FROM signals\n"

TICK_SIGNAL_SQL = _ENRICHED + "\nSELECT seq, preset, quote, ts, last, low, signal FROM signals\n"

MINUTE_SNAPSHOT_SQL = _ENRICHED + """
SELECT seq, ts, time, hour(ts) AS hour, minute(ts) AS minute, quote, last, change, change_pct, prior, open, high, low,
  volume, value, CAST(ts AS DATE) AS day, preset, breakout_h, breakout_l, breakout_mh, breakout_ml, signal
FROM (SELECT *, row_number() OVER (PARTITION BY quote, preset, CAST(ts AS DATE), hour(ts), minute(ts)
  ORDER BY ts DESC, seq DESC) AS rn FROM signals) WHERE rn = 1
"""

TICK_PRIOR_CHECK_SQL = "WITH" + DEDUP_BARS + """,
polls AS (SELECT DISTINCT seq, quote, CAST(ts AS DATE) AS day, prior FROM quote_ticks),
days AS (SELECT DISTINCT quote, day FROM polls),
expected AS (
  SELECT d.quote, d.day, arg_max({'c': b.close}, b.date).c AS expected_close
  FROM days d JOIN bars b ON b.quote = d.quote AND b.date < d.day GROUP BY d.quote, d.day)
SELECT p.quote, p.day, any_value(e.expected_close) AS expected_close, count(*) AS n_polls,
  count(DISTINCT p.prior) AS n_priors,
  count(*) FILTER (WHERE e.expected_close IS NULL OR p.prior IS DISTINCT FROM e.expected_close) AS mismatches
FROM polls p JOIN expected e USING (quote, day) GROUP BY p.quote, p.day
"""

SUBSCRIBER_SIGNALS_SQL = "WITH" + LOG_DEDUP + """,
batch AS (SELECT * FROM dedup WHERE rec_date = (SELECT max(rec_date) FROM dedup)),
subs AS (""" + SUBSCRIBER_REFRESH_SQL + """)
SELECT s.id_name, b.preset, b.rec_date, b.date, b.quote, b.signal, b.seq, b.close, b.volume, b.chg_d_pct,
  b.chg_w_pct, b.chg_m_pct, b.breakout_l, b.breakout_h, b.nday_drawdown_pct, b.max_drawdown_pct
FROM subs s JOIN batch b ON b.preset = s.preset WHERE s.active
"""

SIGNAL_OUTCOMES_SQL = "WITH" + DEDUP_BARS + "," + LOG_DEDUP + """,
ev AS (SELECT date, quote, preset, rec_date, signal FROM dedup WHERE signal IN ('Entry', 'Exit')),
pb AS (SELECT quote, date, close, row_number() OVER (PARTITION BY quote ORDER BY date) AS pos FROM bars),
le AS (SELECT e.date, e.quote, count(b.date) AS n_le FROM (SELECT DISTINCT date, quote FROM ev) e
  LEFT JOIN bars b ON b.quote = e.quote AND b.date <= e.date GROUP BY e.date, e.quote),
j AS (SELECT ev.*, b0.close AS base_close, b5.close AS c5, b20.close AS c20 FROM ev
  JOIN le USING (date, quote)
  LEFT JOIN bars b0 ON b0.quote = ev.quote AND b0.date = ev.date
  LEFT JOIN pb b5 ON b5.quote = ev.quote AND b5.pos = le.n_le + 5
  LEFT JOIN pb b20 ON b20.quote = ev.quote AND b20.pos = le.n_le + 20)
SELECT date, quote, preset, rec_date, signal, base_close,""" + f"""
  {_r('(c5 - base_close) / nullif(base_close, 0) * 100', 2)} AS ret_5_pct,
  {_r('(c20 - base_close) / nullif(base_close, 0) * 100', 2)} AS ret_20_pct
FROM j
"""

_WALK = "WITH" + DEDUP_BARS + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY date) - 1 AS pos,
  count(*) OVER (PARTITION BY quote) AS n,
  count(close) OVER (PARTITION BY quote ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS closes
  FROM bars),
src AS (""" + CROSS_PRESETS.format(bars="placed") + "\n)" + _indicators("src") + """,
walk AS (SELECT *,
  CAST(sum(CAST(round(close * 100) AS BIGINT)) OVER (PARTITION BY preset, quote ORDER BY date
    ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS DOUBLE) / 10000.0 AS close_avg100
  FROM ind),
wf AS (SELECT * FROM walk WHERE pos >= 99 AND pos <= n - 2 AND closes = 100),
sig AS (SELECT *, CAST(gl_units3 AS DOUBLE) / 300.0 AS gl_ratio_slow,
  CASE WHEN coalesce(sma_s > sma_l, false) AND coalesce(sto_k > sto_d, false)
         AND coalesce(3 * gl_units > gl_units3, false) AND coalesce(close > close_avg100, false) THEN 'Entry'
       WHEN coalesce(sma_s < sma_l, false) AND coalesce(3 * gl_units < gl_units3, false)
         AND coalesce(value_m >= p_value / 1e6, false) AND coalesce(p_price_min < close, false)
         AND coalesce(close < p_price_max, false) THEN 'Exit' END AS raw_signal
  FROM wf)"""

WALK_FORWARD_INDICATORS_SQL = _WALK + """
SELECT preset, quote, date, close, value_m, sma_s, sma_l, sto_k, sto_d, gl_ratio, gl_ratio_slow,
  close_avg100 AS close_avg FROM sig
"""

BACKTEST_SIGNALS_SQL = _WALK + "\nSELECT preset, quote, date, close, raw_signal FROM sig\n"

STRATEGY_BACKTEST_SQL = _WALK + """,
carried AS (SELECT preset, quote, date, close, raw_signal,
  CAST(row_number() OVER (PARTITION BY preset, quote ORDER BY date) AS INTEGER) AS day,
  last_value(raw_signal IGNORE NULLS) OVER (PARTITION BY preset, quote ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS signal,
  CAST(round(close * 100) AS BIGINT) AS c FROM sig),
steps AS (SELECT *, first_value(close) OVER (PARTITION BY preset, quote ORDER BY day) AS c0,
  CASE WHEN day > 1 THEN c - lag(c) OVER (PARTITION BY preset, quote ORDER BY day) ELSE 0 END AS chg,
  lag(signal) OVER (PARTITION BY preset, quote ORDER BY day) AS prev_signal FROM carried),
sums AS (SELECT *,
  sum(CASE WHEN signal = 'Entry' THEN chg ELSE 0 END) OVER (PARTITION BY preset, quote ORDER BY day) AS same,
  sum(CASE WHEN prev_signal = 'Entry' THEN chg ELSE 0 END) OVER (PARTITION BY preset, quote ORDER BY day) AS nxt
  FROM steps)
SELECT preset, quote, date, day, close, raw_signal, signal,""" + f"""
  {_r('(close - c0) / nullif(c0, 0) * 100', 2)} AS hold_pct,
  {_r('(same / 100.0) / nullif(c0, 0) * 100', 2)} AS strategy_pct,
  {_r('(nxt / 100.0) / nullif(c0, 0) * 100', 2)} AS strategy_lag1_pct
FROM sums
"""

BACKTEST_SUMMARY_SQL = f"""
WITH bt AS ({STRATEGY_BACKTEST_SQL})
SELECT preset, quote, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS n_days,
  arg_max(close, date) AS last_close, arg_max(hold_pct, date) AS hold_pct,
  arg_max(strategy_pct, date) AS strategy_pct, arg_max(strategy_lag1_pct, date) AS strategy_lag1_pct
FROM bt GROUP BY preset, quote
"""

SQL_BY_QUERY.update({
    "bar_validation": BAR_VALIDATION_SQL,
    "support_resistance": SUPPORT_RESISTANCE_SQL,
    "trend_line": TREND_LINE_SQL,
    "channel_distance": CHANNEL_DISTANCE_SQL,
    "regime_flags": REGIME_FLAGS_SQL,
    "symbol_summary": SYMBOL_SUMMARY_SQL,
    "sector_breadth": SECTOR_BREADTH_SQL,
    "rank_signals": RANK_SIGNALS_SQL,
    "latch_state": LATCH_STATE_SQL,
    "enrich_ticks": ENRICH_TICKS_SQL,
    "tick_signal": TICK_SIGNAL_SQL,
    "minute_snapshot": MINUTE_SNAPSHOT_SQL,
    "tick_prior_check": TICK_PRIOR_CHECK_SQL,
    "subscriber_signals": SUBSCRIBER_SIGNALS_SQL,
    "signal_outcomes": SIGNAL_OUTCOMES_SQL,
    "walk_forward_indicators": WALK_FORWARD_INDICATORS_SQL,
    "backtest_signals": BACKTEST_SIGNALS_SQL,
    "strategy_backtest": STRATEGY_BACKTEST_SQL,
    "backtest_summary": BACKTEST_SUMMARY_SQL,
})

CARRY_POSITION_SQL = f"""
WITH bt AS ({STRATEGY_BACKTEST_SQL})
SELECT preset, quote, date, day, close, raw_signal, signal FROM bt
"""

HOLD_RETURN_SQL = f"""
WITH bt AS ({STRATEGY_BACKTEST_SQL})
SELECT preset, quote, date, hold_pct FROM bt
"""

STRATEGY_RETURN_SQL = f"""
WITH bt AS ({STRATEGY_BACKTEST_SQL})
SELECT preset, quote, date, strategy_pct, strategy_lag1_pct FROM bt
"""

PRESET_COMPARISON_SQL = f"""
WITH s AS ({BACKTEST_SUMMARY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY strategy_pct DESC NULLS LAST, preset) AS rn,
  CAST(count(*) OVER (PARTITION BY quote) AS INTEGER) AS n_presets FROM s)
SELECT quote, preset AS best_preset, strategy_pct, hold_pct, strategy_pct - hold_pct AS excess_pct, n_presets
FROM r WHERE rn = 1
"""

SCREEN_REJECTS_SQL = SNAPSHOT_INDICATORS + """
SELECT preset, quote, n_bars, 'fewer than 21 bars' AS reason FROM full_ind WHERE day = 100 AND n_bars < 21
"""

_BATCH_SUBS = "WITH" + LOG_DEDUP + """,
batch AS (SELECT * FROM dedup WHERE rec_date = (SELECT max(rec_date) FROM dedup)),
subs AS (""" + SUBSCRIBER_REFRESH_SQL + """),
active AS (SELECT * FROM subs WHERE active)"""

TOP_PICKS_SQL = _BATCH_SUBS + """,
ranked AS (SELECT preset, signal, quote, date,
  row_number() OVER (PARTITION BY preset, signal ORDER BY chg_d_pct ASC NULLS LAST, chg_w_pct ASC NULLS LAST,
    nday_drawdown_pct ASC NULLS LAST, volume DESC NULLS LAST, quote) AS rk,
  count(*) OVER (PARTITION BY preset, signal) AS n
  FROM batch WHERE signal IN ('Entry', 'Exit')),
k AS (SELECT id_name, preset, coalesce(CAST(round_even(send_limit / 2.0, 0) AS INTEGER), 0) AS k FROM active),
picked AS (SELECT k.id_name, r.*, k.k FROM k JOIN ranked r USING (preset) WHERE r.rk <= k.k),
exits AS (SELECT preset, max(n) AS n_exit FROM ranked WHERE signal = 'Exit' GROUP BY preset)
SELECT id_name,
  CAST(CASE WHEN signal = 'Exit' THEN rk ELSE least(k, coalesce(n_exit, 0)) + rk END AS INTEGER) AS pick,
  quote, signal, date
FROM picked LEFT JOIN exits USING (preset)
"""

SIGNAL_DIGEST_SQL = _BATCH_SUBS + """,
lists AS (SELECT preset,
  coalesce(string_agg(quote, ' ' ORDER BY seq) FILTER (WHERE signal = 'Entry'), '') AS e,
  coalesce(string_agg(quote, ' ' ORDER BY seq) FILTER (WHERE signal = 'Exit'), '') AS x
  FROM batch GROUP BY preset)
SELECT a.id_name, a.preset,
  strftime((SELECT max(rec_date) FROM signal_log), '%d/%m/%Y') || chr(10) || 'Preset Name "' || a.preset || '" ' || chr(10)
  || 'Trade Entry △ ' || chr(10) || '   ' || coalesce(l.e, '') || chr(10)
  || 'Trade Exit ▽ ' || chr(10) || '   ' || coalesce(l.x, '') || chr(10) AS text
FROM active a LEFT JOIN lists l USING (preset)
"""

SUBSCRIBER_LAST_SENT_UPDATE_SQL = """
WITH subs AS (""" + SUBSCRIBER_REFRESH_SQL + """),
firsts AS (SELECT s.id_name, min(r.sheet_row) AS sheet_row FROM subscribers r JOIN subs s USING (id_name)
  WHERE s.active GROUP BY s.id_name),
run AS (SELECT CAST(max(rec_date) AS TIMESTAMP) + INTERVAL 18 HOUR AS ts FROM signal_log)
SELECT r.id_name, r.description, r.preset, r.recipient, r.active, r.realtime, r.message, r.image, r.send_limit,
  CASE WHEN f.sheet_row IS NOT NULL THEN (SELECT ts FROM run) ELSE r.last_sent END AS last_sent, r.sheet_row
FROM subscribers r LEFT JOIN firsts f USING (sheet_row)
"""

SQL_BY_QUERY.update({
    "carry_position": CARRY_POSITION_SQL,
    "hold_return": HOLD_RETURN_SQL,
    "strategy_return": STRATEGY_RETURN_SQL,
    "preset_comparison": PRESET_COMPARISON_SQL,
    "screen_rejects": SCREEN_REJECTS_SQL,
    "top_picks": TOP_PICKS_SQL,
    "signal_digest": SIGNAL_DIGEST_SQL,
    "subscriber_last_sent_update": SUBSCRIBER_LAST_SENT_UPDATE_SQL,
})
