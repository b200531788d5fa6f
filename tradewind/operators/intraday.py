"""Intraday alerting: session filter, watchlist, tick signals, the buy/sell latch and tick log.

The latch of a (quote, preset) alternates: an Entry while flat emits a buy and
goes long, an Exit while long emits a sell and goes flat, anything else emits
nothing. After any Entry or Exit the state equals that signal, so an alert is
emitted exactly when a valid signal differs from the key's previous valid
signal (or from the starting state). That turns the latch into a "previous
value" scan, computed with the skew-safe two-level scan of
:mod:`tradewind.functions.scan` instead of a per-key loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.joins import bounded_side
from tradewind.functions.numeric import div, r2
from tradewind.functions.scan import DEFAULT_BUCKET, last_before, max_before, partition_by_bucket
from tradewind.functions.text import float_text, yes_no
from tradewind.operators.signal_log import LOG_KEY, dedup_log, latest_batch
from tradewind.session import cut_lineage
from tradewind.sources.tables import LEVEL_COLUMNS, TICK_COLUMNS, TICK_LOG_COLUMNS

KEY = ["quote", "preset"]
# Trading sessions as (start, end) minute of day, both inclusive: 09:45-12:45 and 14:15-17:15.
SESSIONS = [(9 * 60 + 45, 12 * 60 + 45), (14 * 60 + 15, 17 * 60 + 15)]


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows with equal ``seq`` are copies)."""
    return ticks.dropDuplicates(["seq"])


def in_session(ts: Column | str = "ts", sessions=SESSIONS) -> Column:
    """Monday to Friday, minute of day inside a session; a session whose start
    is not before its end wraps midnight."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    minute = F.hour(ts) * 60 + F.minute(ts)
    weekday = F.dayofweek(ts).between(2, 6)
    cond = F.lit(False)
    for start, end in sessions:
        if start < end:
            cond = cond | minute.between(start, end)
        else:
            cond = cond | (minute >= start) | (minute <= end)
    return weekday & cond


def session_filter(ticks: DataFrame, sessions=SESSIONS) -> DataFrame:
    """In-session polls, one per ``seq`` (filtered before the repeats are dropped)."""
    return dedup_ticks(ticks.where(in_session("ts", sessions))).select(*TICK_COLUMNS)


def session_ticks(ticks: DataFrame, sessions=SESSIONS) -> DataFrame:
    """In-session polls with repeats kept: for steps that drop repeats themselves
    or are not affected by them (a repeated poll is an identical row)."""
    return ticks.where(in_session("ts", sessions)).select(*TICK_COLUMNS)


def watchlist(log: DataFrame) -> DataFrame:
    """Entry rows of the latest batch, one per (quote, preset): the greatest ``seq``."""
    cols = ["rec_date", "date", "close", *LEVEL_COLUMNS, "seq"]
    needed = log.select(*KEY, "signal", *cols)
    batch = latest_batch(dedup_log(needed)).where(F.col("signal") == "Entry")
    best = batch.groupBy(*KEY).agg(F.max_by(F.struct(*cols), "seq").alias("r"))
    return best.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in cols])


def logged_watchlists(log: DataFrame) -> DataFrame:
    """The watchlist as it was after every logged run: (rec_date, quote, preset, levels).

    A run's row counts unless the log held a newer copy by then.
    """
    by_then = Window.partitionBy(*LOG_KEY).orderBy("rec_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = log.select(*LOG_KEY, "rec_date", "signal", "seq", *LEVEL_COLUMNS, F.max("seq").over(by_then).alias("_newest"))
    best = rows.where((F.col("seq") == F.col("_newest")) & (F.col("signal") == "Entry")).groupBy("rec_date", *KEY).agg(
        F.max_by(F.struct(*LEVEL_COLUMNS), "seq").alias("r"))
    return best.select("rec_date", *KEY, "r.*")


def enrich_by_day(session_ticks: DataFrame, lists: DataFrame) -> DataFrame:
    """Each tick once per preset watching its quote on the tick's day; ``lists`` is (day, run_date, quote, preset, levels)."""
    placed = session_ticks.withColumn("day", F.to_date("ts"))
    return placed.join(bounded_side(lists), ["day", "quote"]).select(*TICK_COLUMNS, "preset", *LEVEL_COLUMNS, "run_date")


def enrich(session_ticks: DataFrame, watch: DataFrame) -> DataFrame:
    """Each tick once per preset watching its quote, with that preset's channel levels.

    The watchlist (bounded by symbols times presets) is broadcast after a size
    check, so a very active symbol does not concentrate in one join task.
    """
    levels = bounded_side(watch.select("quote", "preset", *LEVEL_COLUMNS))
    return session_ticks.join(levels, "quote").select(*TICK_COLUMNS, "preset", *LEVEL_COLUMNS)


def tick_signal_col() -> Column:
    """Entry inside the lower channel or on a rebound through its low, Exit below the
    low, Entry above the upper mid level; nothing when no trade yet (last = 0)."""
    last, low = F.col("last"), F.col("low")
    bl, ml, mh = F.col("breakout_l"), F.col("breakout_ml"), F.col("breakout_mh")
    return (
        F.when(last == 0, F.lit(None).cast("string"))
        .when((bl < last) & (last < ml), F.lit("Entry"))
        .when(last < bl, F.lit("Exit"))
        .when((low < bl) & (bl < last), F.lit("Entry"))
        .when(last > mh, F.lit("Entry"))
    )


def with_signal(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("signal", tick_signal_col())


def latch_state(tick_log: DataFrame, watch: DataFrame) -> DataFrame:
    """Starting flags per watched (quote, preset): the latest stored row's flags; flat when unseen."""
    last = tick_log.groupBy(*KEY).agg(
        F.max_by(F.struct("send_buy", "send_sell"), F.struct("ts", "seq")).alias("f")
    )
    joined = watch.select(*KEY).join(last, KEY, "left")
    return joined.select(
        *KEY,
        F.coalesce(F.col("f.send_buy") == "yes", F.lit(False)).alias("send_buy"),
        F.coalesce(F.col("f.send_sell") == "yes", F.lit(True)).alias("send_sell"),
    )


def scan_signals(signals: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per (seq, preset) marked ``late`` or not, with its valid signal and
    the key's previous valid signal (``_prev_valid``).

    The polls are partitioned and written once; alerts, final flags and minute
    snapshots can all be read from the result.
    """
    s = cut_lineage(partition_by_bucket(signals, KEY, "seq", bucket_size))
    s = max_before(s, KEY, "seq", "ts", "_prev_max_ts")
    late = F.coalesce(F.col("ts") <= F.col("_prev_max_ts"), F.lit(False))
    s = s.withColumn("late", late)
    valid = F.when(~F.col("late") & F.col("signal").isin("Entry", "Exit"), F.col("signal"))
    s = s.withColumn("_valid", valid)
    return last_before(s, KEY, "seq", "_valid", "_prev_valid")


def _start_signal() -> Column:
    """The starting state as the signal that would have produced it (null: either fires)."""
    b, s = F.col("send_buy"), F.col("send_sell")
    return F.when(b & ~s, F.lit("Entry")).when(~b & s, F.lit("Exit"))


def alert_latch(signals: DataFrame, state: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Alerts from tick signals and starting flags: one row per emitted buy or sell.

    A tick is late when its ``ts`` is not after the greatest ``ts`` of the key's
    earlier ticks (by ``seq``); late ticks neither alert nor move the latch.
    """
    return alerts_from_scan(scan_signals(signals, bucket_size), state)


def alerts_from_scan(scanned: DataFrame, state: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Alerts of a :func:`scan_signals` result, starting from the given flags; ``extra`` columns are kept."""
    joined = scanned.join(bounded_side(state), KEY, "left").fillna({"send_buy": False, "send_sell": True})
    prev = F.coalesce(F.col("_prev_valid"), _start_signal())
    stuck = F.col("send_buy") & F.col("send_sell")
    fires = F.col("_valid").isNotNull() & ~stuck & (prev.isNull() | (F.col("_valid") != prev))
    side = F.when(F.col("_valid") == "Entry", F.lit("buy")).otherwise(F.lit("sell"))
    return joined.where(fires).select(
        "quote", "preset", "seq", "ts", *extra, side.alias("side"),
        F.col("last").alias("price"), F.col("breakout_l").alias("stop"),
    )


def final_flags(signals: DataFrame, state: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """The latch flags per key after all ticks: set by the last valid signal, unless stuck."""
    return flags_from_scan(scan_signals(signals, bucket_size), state)


def flags_from_scan(scanned: DataFrame, state: DataFrame) -> DataFrame:
    """Final flags per key of a :func:`scan_signals` result."""
    last_valid = scanned.groupBy(*KEY).agg(
        F.max_by("_valid", F.when(F.col("_valid").isNotNull(), F.col("seq"))).alias("_last")
    )
    joined = state.join(last_valid, KEY, "left")
    stuck = F.col("send_buy") & F.col("send_sell")
    moved = ~stuck & F.col("_last").isNotNull()
    return joined.select(
        *KEY,
        F.when(moved, F.col("_last") == "Entry").otherwise(F.col("send_buy")).alias("send_buy"),
        F.when(moved, F.col("_last") == "Exit").otherwise(F.col("send_sell")).alias("send_sell"),
    )


SNAPSHOT_COLUMNS = [*TICK_COLUMNS, "day", "preset", *LEVEL_COLUMNS, "signal"]


def minute_snapshot(signals: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Last enriched tick per (quote, preset, day, hour, minute) of ``ts``, alerted or not.

    ``within`` names further columns by which the rows are kept apart.
    """
    within = within or []
    keyed = signals.select(
        "*", F.to_date("ts").alias("day"), F.hour("ts").alias("_h"), F.minute("ts").alias("_m")
    )
    others = [c for c in SNAPSHOT_COLUMNS if c not in ("quote", "preset", "day")]
    best = keyed.groupBy("quote", "preset", "day", "_h", "_m", *within).agg(
        F.max_by(F.struct(*others), F.struct("ts", "seq")).alias("r")
    )
    return best.select(
        *[F.col(c) if c in ("quote", "preset", "day") else F.col(f"r.{c}").alias(c) for c in SNAPSHOT_COLUMNS], *within
    ).withColumn("hour", F.hour("ts")).withColumn("minute", F.minute("ts")).select(*SNAPSHOT_COLUMNS, *within)


def merge_tick_log(tick_log: DataFrame, snapshots: DataFrame, flags: DataFrame, cap: int | None = 20000) -> DataFrame:
    """Today's minute snapshots merged into the tick log, flags refreshed, newest ``cap`` rows (None: all) kept."""
    new = snapshots.select(
        *TICK_COLUMNS, "preset", *LEVEL_COLUMNS, F.coalesce("signal", F.lit("")).alias("signal"),
        F.lit(None).cast("string").alias("send_buy"), F.lit(None).cast("string").alias("send_sell"),
    )
    both = tick_log.select(*TICK_LOG_COLUMNS).unionByName(new)
    others = [c for c in TICK_LOG_COLUMNS if c not in KEY]
    per_minute = both.groupBy(*KEY, F.to_date("ts").alias("_d"), F.hour("ts").alias("_h"), F.minute("ts").alias("_m")).agg(
        F.max_by(F.struct(*others), F.struct("ts", "seq")).alias("r")
    ).select(*KEY, *[F.col(f"r.{c}").alias(c) for c in others])
    stored = per_minute.where(F.col("send_buy").isNotNull()).groupBy(*KEY).agg(
        F.max_by(F.struct("send_buy", "send_sell"), F.struct("ts", "seq")).alias("s")
    )
    latch = flags.select(*KEY, yes_no("send_buy").alias("_lb"), yes_no("send_sell").alias("_ls"))
    out = per_minute.drop("send_buy", "send_sell").join(stored, KEY, "left").join(latch, KEY, "left")
    out = out.select(
        *[c for c in TICK_LOG_COLUMNS if c not in ("send_buy", "send_sell")],
        F.coalesce("_lb", "s.send_buy").alias("send_buy"),
        F.coalesce("_ls", "s.send_sell").alias("send_sell"),
    ).select(*TICK_LOG_COLUMNS)
    return out if cap is None else out.orderBy(F.col("ts").desc(), F.col("seq").desc()).limit(cap)


def route(alerts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Each alert once per subscriber of its preset taking intraday alerts (``active`` is not checked)."""
    takers = subscribers.where(F.col("realtime")).select("id_name", "recipient", "preset")
    return takers.join(alerts, "preset").select(
        "id_name", "recipient", "quote", "preset", "seq", "side", "price", "stop"
    )


def alert_text() -> Column:
    """``Buy    Q    price`` + line feed + ``Cut Loss    stop (▽pct%)``, or ``Sell    Q    price``."""
    gap = F.lit("    ")
    pct = r2(div(F.col("price") - F.col("stop"), F.col("price")) * F.lit(100.0))
    buy = F.concat(
        F.lit("Buy"), gap, F.col("quote"), gap, float_text("price"), F.lit("\n"),
        F.lit("Cut Loss"), gap, float_text("stop"), F.lit(" (▽"), float_text(pct), F.lit("%)"),
    )
    sell = F.concat(F.lit("Sell"), gap, F.col("quote"), gap, float_text("price"))
    return F.when(F.col("side") == "buy", buy).otherwise(sell)


def alert_summary(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("preset", F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("side") == "buy").alias("n_buy"),
        F.count_if(F.col("side") == "sell").alias("n_sell"),
        F.countDistinct("quote").alias("n_quotes"),
    )


def validate_ticks(ticks: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Every distinct poll with its flags: repeated, late (an earlier-arrived poll has a
    later stamp), out of session, no trade, missing low, missing volume or value.

    Polls are partitioned by ranges of ``seq``; copies of a poll meet in one
    partition, and lateness is a two-level running maximum over the ranges.
    """
    distinct = cut_lineage(partition_by_bucket(ticks.select(*TICK_COLUMNS), [], "seq", bucket_size))
    scanned = max_before(distinct, [], "seq", "ts", "_prev_max_ts")
    return scanned.select(
        "seq", "quote", "ts",
        (F.col("_copies") > 1).alias("repeated"),
        F.coalesce(F.col("_prev_max_ts") > F.col("ts"), F.lit(False)).alias("late"),
        (~in_session("ts")).alias("out_of_session"),
        F.coalesce(F.col("last") == 0, F.lit(False)).alias("no_trade"),
        F.coalesce(F.col("low") == 0, F.lit(False)).alias("missing_low"),
        (F.col("volume").isNull() | F.col("value").isNull()).alias("missing_volume"),
    )


def hot_symbols(ticks: DataFrame, share: float = 0.05) -> DataFrame:
    """Symbols drawing more than ``share`` of a day's polls, with poll counts.

    Counts are exact: grouping by (day, quote) combines map-side, so even a
    symbol with a large share of all polls is pre-counted in every task.
    """
    polls = dedup_ticks(ticks).select("quote", F.to_date("ts").alias("day"))
    per_quote = polls.groupBy("day", "quote").agg(F.count(F.lit(1)).alias("n_polls"))
    totals = per_quote.groupBy("day").agg(F.sum("n_polls").alias("total"))
    return per_quote.join(totals, "day").where(F.col("n_polls") > F.col("total") * F.lit(share)).select(
        "day", "quote", "n_polls", "total"
    )


def prior_check(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Each (quote, day)'s polled prior closes against the close of the symbol's
    latest stored bar dated before that day.

    Polls are first counted per (quote, day, prior), so a busy symbol shrinks to
    a few rows before the as-of lookup; the lookup places poll days among bar
    dates per symbol and carries the latest earlier bar forward.
    """
    polls = dedup_ticks(ticks).select("quote", F.to_date("ts").alias("day"), "prior")
    per_prior = polls.groupBy("quote", "day", "prior").agg(F.count(F.lit(1)).alias("_n"))
    days = per_prior.select("quote", "day").distinct()
    marks = days.select("quote", F.col("day").alias("date"), F.lit(0).alias("_bar"), F.lit(None).cast("struct<date:date,close:double>").alias("_b"))
    bar_rows = bars.select("quote", "date", F.lit(1).alias("_bar"), F.struct("date", "close").alias("_b"))
    order = Window.partitionBy("quote").orderBy("date", "_bar").rowsBetween(Window.unboundedPreceding, -1)
    placed = marks.unionByName(bar_rows).select(
        "quote", "date", "_bar", F.last("_b", ignorenulls=True).over(order).alias("_before")
    ).where(F.col("_bar") == 0)
    expected = placed.where(F.col("_before").isNotNull()).select(
        "quote", F.col("date").alias("day"), F.col("_before.close").alias("expected_close")
    )
    joined = per_prior.join(expected, ["quote", "day"])
    mismatch = F.when(
        F.col("expected_close").isNull() | ~F.col("prior").eqNullSafe(F.col("expected_close")), F.col("_n")
    ).otherwise(F.lit(0))
    return joined.groupBy("quote", "day").agg(
        F.first("expected_close").alias("expected_close"),
        F.sum("_n").alias("n_polls"),
        F.count("prior").alias("n_priors"),
        F.sum(mismatch).alias("mismatches"),
    )


def routed_messages(alerts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every alert worded and addressed to the subscribers of its preset who take intraday alerts."""
    takers = subscribers.where(F.col("realtime")).select("id_name", "recipient", "preset")
    return takers.join(alerts.withColumn("text", alert_text()), "preset").select(
        "id_name", "recipient", "quote", "preset", "seq", "ts", "side", "price", "stop", "text"
    )


def alert_outcomes(alerts: DataFrame, session_ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """The price move after each alert, to the day's last trade and to the next bar's close."""
    day = F.to_date("ts").alias("day")
    last = session_ticks.where(F.col("last") != 0).groupBy("quote", day).agg(
        F.max_by("last", F.struct("ts", "seq")).alias("day_last"))
    placed = alerts.select("quote", "preset", "seq", "ts", "side", "price", day)
    # each alert day is placed among its symbol's bars, and the next bar is carried back to it
    marks = placed.select("quote", F.col("day").alias("date")).distinct().withColumn("_bar", F.lit(None).cast("struct<date:date,close:double>"))
    both = marks.unionByName(bars.select("quote", "date", F.struct("date", "close").alias("_bar")))
    # bars of the alert day itself come before it
    later = Window.partitionBy("quote").orderBy("date", F.col("_bar").isNull()).rowsBetween(1, Window.unboundedFollowing)
    following = both.withColumn("_next", F.first("_bar", ignorenulls=True).over(later)).where(F.col("_bar").isNull()).select(
        "quote", F.col("date").alias("day"), "_next")
    out = placed.join(last, ["quote", "day"], "left").join(following, ["quote", "day"], "left").withColumns(
        {"next_date": F.col("_next.date"), "next_close": F.col("_next.close")})

    def move(to: str) -> Column:
        return r2(div(F.col(to) - F.col("price"), F.col("price")) * F.lit(100.0))

    return out.select(
        "quote", "preset", "seq", "ts", "side", "price", "day_last", move("day_last").alias("day_move_pct"),
        "next_date", "next_close", move("next_close").alias("next_move_pct"))
