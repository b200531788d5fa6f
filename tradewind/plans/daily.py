"""Daily bar jobs: bar store upkeep, per-bar indicators and the daily screen.

Each function takes a SparkSession and the folder holding the stored tables and
returns a lazy DataFrame; functions that persist results take an output path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators import bars as B
from tradewind.operators import screening as S
from tradewind.operators.indicators import Preset, indicators_long, load_presets
from tradewind.sources.tables import BAR_COLUMNS, Tables


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.clean_bars(Tables(spark, folder).daily_bars)


def _recent_bars(spark: SparkSession, folder: str, as_of=None, n: int = 101) -> DataFrame:
    """The deduplicated bars of each symbol's newest ``n`` dates, cut before they are shuffled."""
    return B.clean_bars(B.newest_dates(Tables(spark, folder).daily_bars, as_of, n))


def _presets(spark: SparkSession, folder: str):
    """The preset list (a small configuration dimension)."""
    return load_presets(Tables(spark, folder).presets)


def _as_of(spark: SparkSession, folder: str, as_of) -> dt.date:
    """The run date: the given one, or the newest stored bar date."""
    if as_of is not None:
        return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return S.greatest_date(Tables(spark, folder).daily_bars.select("date"))


# --- bar store -----------------------------------------------------------------

def bar_store_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (quote, date), the latest load winning."""
    return B.latest_load(Tables(spark, folder).daily_bars)


def bar_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored bar with the reasons it cannot be used."""
    out = B.validate_bars(Tables(spark, folder).daily_bars)
    return out.select(
        "quote", "date", "loaded_at", "repeated", "superseded", "null_price",
        "inverted", "outside", "no_volume", "valid",
    )


def trailing_bars(spark: SparkSession, folder: str, as_of=None, n: int = 101) -> DataFrame:
    """Each symbol's newest ``n`` bars as of a date, the newest numbered ``n - 1``."""
    snap = B.trailing_bars(_recent_bars(spark, folder, as_of, n), as_of, n)
    return snap.select("quote", "date", "day", *BAR_COLUMNS[2:])


def traded_value(spark: SparkSession, folder: str) -> DataFrame:
    return B.traded_value(_bars(spark, folder))


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    return B.price_change(_bars(spark, folder))


def volume_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return B.volume_indicators(_bars(spark, folder))


def candles(spark: SparkSession, folder: str) -> DataFrame:
    return B.candles(_bars(spark, folder))


# --- per-preset indicators over the whole history --------------------------------

def _history_indicators(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    presets = _presets(spark, folder)
    ind = indicators_long(
        _bars(spark, folder), presets, per_preset=columns, shared=[], whole_stats=False
    )
    return ind.select("preset", "quote", "date", *columns)


def slow_stochastic(spark: SparkSession, folder: str) -> DataFrame:
    """Slow stochastic %K and %D per bar under each preset."""
    return _history_indicators(spark, folder, ["sto_k", "sto_d"])


def price_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Breakout channel high, low and mid levels per bar under each preset."""
    return _history_indicators(
        spark, folder, ["breakout_l", "breakout_ml", "breakout_m", "breakout_mh", "breakout_h"]
    )


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _history_indicators(spark, folder, ["sma_s", "sma_l"])


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    return _history_indicators(spark, folder, ["gain", "loss", "gl_ratio", "gl_ratio_slow"])


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return _history_indicators(spark, folder, ["drawdown_pct", "nday_drawdown_pct"])


def range_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return _history_indicators(spark, folder, ["nday_range_pct", "atr_pct"])


def channel_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Bars closing above the previous bar's channel high or below its channel low."""
    ch = _history_indicators(spark, folder, ["breakout_h", "breakout_l"])
    bars = _bars(spark, folder).select("quote", "date", "close")
    w = Window.partitionBy("preset", "quote").orderBy("date")
    prev = ch.join(bars, ["quote", "date"]).select(
        "preset", "quote", "date", "close",
        F.lag("breakout_h").over(w).alias("prev_h"),
        F.lag("breakout_l").over(w).alias("prev_l"),
    )
    kinds = F.array(
        F.when(F.col("close") > F.col("prev_h"), F.lit("breakout")),
        F.when(F.col("close") < F.col("prev_l"), F.lit("breakdown")),
    )
    return (
        prev.select("*", F.explode(kinds).alias("kind"))
        .where(F.col("kind").isNotNull())
        .select("preset", "quote", "date", "kind", "close", "prev_h", "prev_l")
    )


# --- snapshot indicators and the screen ---------------------------------------------

def indicator_frame_long(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The long snapshot frame with helper columns (settings, close_avg, n_bars)."""
    return S.snapshot_indicators(_recent_bars(spark, folder, as_of), _presets(spark, folder), as_of)


def indicator_frame(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """All 27 indicators for every bar of each symbol's 101-bar snapshot, per preset."""
    return indicator_frame_long(spark, folder, as_of).select(*S.indicator_frame_columns())


def series_stats(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Whole-snapshot averages and maxima per (preset, quote)."""
    latest = S.latest_rows(indicator_frame_long(spark, folder, as_of))
    return latest.select(
        "preset", "quote", "volume_avg", "gl_ratio_avg", "max_drawdown_pct", "close_avg", "n_bars"
    )


def latest_bar(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Newest snapshot row per (preset, quote) with the previous bar's 5-bar volume high."""
    latest = S.latest_rows(indicator_frame_long(spark, folder, as_of))
    return latest.select(
        "preset", "quote", "date", "close", "volume", "value_m", "sma_s", "sma_l", "sto_k", "sto_d",
        "gl_ratio", "gl_ratio_slow", "volume_break_h", "prev_volume_break_h", "n_bars",
    )


def eligibility_filter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    latest = S.latest_rows(indicator_frame_long(spark, folder, as_of))
    kept = latest.where((F.col("n_bars") >= S.MIN_SCREEN_BARS) & S.eligible())
    return kept.select("preset", "quote", "date", "close", "value_m", "close_avg")


def signal_conditions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    latest = S.latest_rows(indicator_frame_long(spark, folder, as_of))
    return S.with_conditions(latest).select("preset", "quote", "date", "entry_ok", "exit_ok", "buy_score")


def regime_flags(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per-bar momentum, ratio and trend regime flags (non-strict)."""
    ind = indicator_frame_long(spark, folder, as_of)

    def t(c):
        return F.coalesce(c, F.lit(False))

    return ind.select(
        "preset", "quote", "date",
        t(F.col("sto_k") >= F.col("sto_d")).alias("sto_up"),
        t(S.gl_at_or_above()).alias("gl_up"),
        t(F.col("sma_s") >= F.col("sma_l")).alias("trend_up"),
    )


def channel_distance(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    from tradewind.functions.numeric import div, r2

    latest = S.latest_rows(indicator_frame_long(spark, folder, as_of))
    return latest.select(
        "preset", "quote", "date",
        r2(div(F.col("close") - F.col("breakout_l"), F.col("close")) * F.lit(100.0)).alias("dist_low_pct"),
        r2(div(F.col("breakout_h") - F.col("close"), F.col("close")) * F.lit(100.0)).alias("dist_high_pct"),
    )


def daily_screen(spark: SparkSession, folder: str, rec_date=None) -> DataFrame:
    """Flagship: every symbol's newest bar under every preset, classified Entry, Exit or none."""
    day = _as_of(spark, folder, rec_date)
    ind = S.snapshot_indicators(_recent_bars(spark, folder, day), _presets(spark, folder), day)
    return S.screen_rows(ind, F.lit(day).cast("date"))


def screen_rejects(spark: SparkSession, folder: str, rec_date=None) -> DataFrame:
    """(preset, quote) pairs left out of the screen for having fewer than 21 bars."""
    day = _as_of(spark, folder, rec_date)
    ind = S.snapshot_indicators(_recent_bars(spark, folder, day), _presets(spark, folder), day)
    return S.short_history(ind)


def rank_signals(spark: SparkSession, folder: str, rec_date=None) -> DataFrame:
    ranked = S.rank_signals(daily_screen(spark, folder, rec_date))
    return ranked.select("rec_date", "preset", "quote", "signal", "seq")


def screens_of(daily_bars: DataFrame, presets: list[Preset], run_dates: list[dt.date]) -> DataFrame:
    """The daily screen of each of ``run_dates`` in one pass over the stored bars.

    The screen for a date looks at each symbol's newest bar on or before it,
    through that bar's own 101-bar snapshot. Every indicator of that row is a
    trailing window that fits in the snapshot, and the snapshot statistics are
    trailing windows too, so no snapshot is copied. A bar is screened for the run dates
    from its own date up to the symbol's next bar.
    """
    n_back = daily_bars.where(F.col("date") >= F.lit(min(run_dates))).select("date").distinct().count()
    n_bars = S.SNAPSHOT_BARS + n_back
    recent = B.trailing_bars(B.clean_bars(B.newest_dates(daily_bars, None, n_bars)), None, n_bars)
    following = F.lead("date").over(B.by_quote()).alias("_next")
    ind = indicators_long(
        recent.select(*BAR_COLUMNS, "day", following), presets,
        whole_stats=False, stats_window=S.SNAPSHOT_BARS, null_after=S.SNAPSHOT_BARS,
    )
    # one row for each run date: bounded by the calendar
    runs = F.broadcast(daily_bars.sparkSession.createDataFrame([(d,) for d in run_dates], "rec_date date"))
    in_force = (F.col("date") <= F.col("rec_date")) & (F.col("_next").isNull() | (F.col("_next") > F.col("rec_date")))
    return S.screen_latest(ind.join(runs, in_force), F.col("rec_date"))


def screen_backfill(spark: SparkSession, folder: str, n_dates: int = 25) -> DataFrame:
    """The daily screen rerun for each of the ``n_dates`` latest trading dates."""
    bars = Tables(spark, folder).daily_bars
    dates = bars.select("date").distinct().orderBy(F.col("date").desc()).limit(n_dates).collect()
    return screens_of(bars, _presets(spark, folder), [r["date"] for r in dates])


def sector_breadth(spark: SparkSession, folder: str, rec_date=None) -> DataFrame:
    """Entries, exits and unsignalled eligible symbols per preset and sector."""
    screen = daily_screen(spark, folder, rec_date)
    sectors = Tables(spark, folder).profiles.select("quote", "sector")
    joined = screen.join(sectors, "quote", "left")
    return joined.groupBy("preset", "sector").agg(
        F.count_if(F.col("signal") == "Entry").alias("n_entry"),
        F.count_if(F.col("signal") == "Exit").alias("n_exit"),
        F.count_if(F.col("signal").isNull()).alias("n_none"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def symbol_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One line per (preset, quote): company, market, price range, settings and risk."""
    ind = indicator_frame_long(spark, folder, as_of)
    agg = ind.groupBy("preset", "quote").agg(
        F.max_by(
            F.struct(
                "date", "close", "max_drawdown_pct", "nday_drawdown_pct", "nday_range_pct", "atr_pct",
                "close_avg", "p_value", "p_price_min", "p_price_max", "p_sma_s", "p_sma_l",
                "p_breakout_h", "p_breakout_l", "p_sto_fast", "p_sto_slow",
            ),
            "date",
        ).alias("n"),
        F.min("low").alias("low_min"),
        F.max("high").alias("high_max"),
    )
    prof = Tables(spark, folder).profiles.select(
        "quote", F.upper("name").alias("name"), "market", "sector"
    )
    return agg.join(prof, "quote", "left").select(
        "preset", "quote", "name", "market", "sector",
        F.col("n.date").alias("last_date"), F.col("n.close").alias("last_close"),
        F.col("n.close_avg").alias("close_avg"), "low_min", "high_max",
        F.col("n.p_value").alias("value"), F.col("n.p_price_min").alias("price_min"),
        F.col("n.p_price_max").alias("price_max"),
        *[F.col(f"n.p_{c}").alias(f"{c}_len") for c in ("sma_s", "sma_l", "breakout_h", "breakout_l", "sto_fast", "sto_slow")],
        F.col("n.max_drawdown_pct").alias("max_drawdown_pct"),
        F.col("n.nday_drawdown_pct").alias("nday_drawdown_pct"),
        F.col("n.nday_range_pct").alias("nday_range_pct"),
        F.col("n.atr_pct").alias("atr_pct"),
    )


def support_resistance(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return B.support_resistance(B.trailing_bars(_recent_bars(spark, folder, as_of), as_of))


def trend_line(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return B.trend_line(B.trailing_bars(_recent_bars(spark, folder, as_of), as_of))


# --- market-wide daily analytics --------------------------------------------------

def daily_movers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top gainers and losers by daily percent change for every trading date."""
    ch = B.price_change(_bars(spark, folder)).where(F.col("chg_d_pct").isNotNull())
    sides = F.array(F.lit("gainer"), F.lit("loser"))
    both = ch.select("date", "quote", "chg_d_pct", F.explode(sides).alias("side"))
    key = F.when(F.col("side") == "gainer", -F.col("chg_d_pct")).otherwise(F.col("chg_d_pct"))
    w = Window.partitionBy("date", "side").orderBy(key.asc(), F.col("quote").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("date", "side", "rank", "quote", "chg_d_pct")
    )


def daily_change_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily change per date, with exact counts."""
    ch = B.price_change(_bars(spark, folder)).where(F.col("chg_d_pct").isNotNull())
    q = F.percentile_approx("chg_d_pct", [0.1, 0.5, 0.9], accuracy)
    return ch.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "date", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


# --- persisted job steps ------------------------------------------------------------

def run_bar_validation(spark: SparkSession, folder: str, clean_store: str, quarantine: str) -> dict[str, str]:
    """Writes valid bars (the latest load of each bar) as a new version of the clean
    store and every other stored row, with its flags, to the quarantine table."""
    from tradewind.sources.sinks import write_version

    checked = B.validate_bars(Tables(spark, folder).daily_bars)
    clean = write_version(checked.where(F.col("valid")).select(*BAR_COLUMNS, "loaded_at"), clean_store)
    return {"clean": clean, "quarantine": write_version(checked.where(~F.col("valid")), quarantine)}


def run_daily_screen(spark: SparkSession, folder: str, out_dir: str, rec_date=None) -> dict[str, str]:
    """Writes one run's screen and its short-history rejects, partitioned by run date,
    as new versions under ``out_dir``."""
    import os

    from tradewind.sources.sinks import write_version

    day = _as_of(spark, folder, rec_date)
    ind = S.snapshot_indicators(_recent_bars(spark, folder, day), _presets(spark, folder), day)
    screen = write_version(S.screen_rows(ind, F.lit(day).cast("date")), os.path.join(out_dir, "screen"), ["rec_date"])
    rejects = S.short_history(ind).withColumn("rec_date", F.lit(day).cast("date"))
    return {
        "screen": screen,
        "screen_rejects": write_version(rejects, os.path.join(out_dir, "screen_rejects"), ["rec_date"]),
    }


def run_screen_backfill(spark: SparkSession, folder: str, out: str, n_dates: int = 25) -> str:
    """Writes the backfilled screens, partitioned by run date, as a new version under ``out``."""
    from tradewind.sources.sinks import write_version

    return write_version(screen_backfill(spark, folder, n_dates), out, ["rec_date"])
