"""Bar store operators: deduplication, validation, snapshots and per-bar projections.

All windows partition by ``quote`` and order by ``date``. A symbol has at most
one bar per trading day, so a partition is bounded by the calendar (a few
thousand rows per decade) however large the table grows; the shuffle spreads
symbols across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import div, r2, roll
from tradewind.sources.tables import BAR_COLUMNS

def by_quote() -> Window:
    """Each symbol's bars in date order."""
    return Window.partitionBy("quote").orderBy("date")


def latest_load(daily_bars: DataFrame) -> DataFrame:
    """One row per (quote, date): the row with the greatest ``loaded_at``.

    The store is partitioned by symbol once; choosing the latest load is a
    window over (quote, date) inside those partitions, so every later window
    by symbol reuses the same exchange instead of shuffling again.
    """
    w = Window.partitionBy("quote", "date").orderBy(F.col("loaded_at").desc())
    ranked = daily_bars.repartition("quote").withColumn("_load_rank", F.row_number().over(w))
    return ranked.where(F.col("_load_rank") == 1).select(*BAR_COLUMNS, "loaded_at")


def clean_bars(daily_bars: DataFrame) -> DataFrame:
    """The bar store as used by indicators: latest load per (quote, date), no ``loaded_at``."""
    return latest_load(daily_bars).select(*BAR_COLUMNS)


def validate_bars(daily_bars: DataFrame) -> DataFrame:
    """One row per distinct (quote, date, loaded_at) with the reasons it cannot be used.

    ``repeated``: stored more than once; ``superseded``: a later load of the same
    bar exists; ``null_price``: a price is missing; ``inverted``: high below low;
    ``outside``: open or close outside [low, high]; ``no_volume``: volume null or 0.
    A flag whose operands are null is false (except ``null_price``).
    """
    value_cols = ["open", "high", "low", "close", "adj_close", "volume"]
    # one exchange by symbol serves both the grouping and the window by (quote, date)
    grouped = daily_bars.repartition("quote").groupBy("quote", "date", "loaded_at").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in value_cols]
    )
    latest = F.max("loaded_at").over(Window.partitionBy("quote", "date"))

    def strict(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    flagged = grouped.select(
        "quote", "date", "loaded_at", *value_cols,
        (F.col("_copies") > 1).alias("repeated"),
        (F.col("loaded_at") < latest).alias("superseded"),
        (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()).alias("null_price"),
        strict(F.col("high") < F.col("low")).alias("inverted"),
        strict(
            (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
            | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))
        ).alias("outside"),
        (F.col("volume").isNull() | strict(F.col("volume") == 0)).alias("no_volume"),
    )
    return flagged.withColumn(
        "valid", ~(F.col("superseded") | F.col("null_price") | F.col("inverted") | F.col("outside"))
    )


def newest_dates(daily_bars: DataFrame, as_of: dt.date | str | None = None, n: int = 101) -> DataFrame:
    """The stored rows of each symbol's newest ``n`` dates on or before ``as_of``, reloads included.

    Planned as a window group limit, so every task drops older dates before the shuffle.
    """
    if as_of is not None:
        daily_bars = daily_bars.where(F.col("date") <= F.lit(as_of).cast("date"))
    rank = F.dense_rank().over(Window.partitionBy("quote").orderBy(F.col("date").desc()))
    return daily_bars.withColumn("_date_rank", rank).where(F.col("_date_rank") <= n).drop("_date_rank")


def trailing_bars(bars: DataFrame, as_of: dt.date | str | None = None, n: int = 101) -> DataFrame:
    """Each symbol's newest ``n`` bars on or before ``as_of``; the newest has ``day = n - 1``.

    ``bars`` is a deduplicated bar store. The per-quote top-n is planned as a
    window group limit, so only ``n`` rows per symbol survive the sort.
    """
    if as_of is not None:
        bars = bars.where(F.col("date") <= F.lit(as_of).cast("date"))
    rank = F.row_number().over(Window.partitionBy("quote").orderBy(F.col("date").desc()))
    return (
        bars.withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .withColumn("day", (F.lit(n) - F.col("_rank")).cast("int"))
        .drop("_rank")
    )


def traded_value_col(volume: Column | str = "volume", close: Column | str = "close") -> Column:
    """Traded value in millions, ``r2((volume / 1e6) * close)``."""
    return r2((F.col(volume) if isinstance(volume, str) else volume) / F.lit(1e6) * F.col(close))


def traded_value(bars: DataFrame) -> DataFrame:
    return bars.select("quote", "date", traded_value_col().alias("value_m"))


def change_pct_col(k: int, order: Window | None = None) -> Column:
    """Percent change of the close over ``k`` bars: ``r2((close - lag_k) / lag_k * 100)``."""
    lagged = F.lag("close", k).over(order or by_quote())
    return r2(div(F.col("close") - lagged, lagged) * F.lit(100.0))


def price_change(bars: DataFrame) -> DataFrame:
    """Daily, weekly and monthly (1, 5, 20 bar) percent change of the close."""
    return bars.select(
        "quote", "date",
        change_pct_col(1).alias("chg_d_pct"),
        change_pct_col(5).alias("chg_w_pct"),
        change_pct_col(20).alias("chg_m_pct"),
    )


def volume_indicators(bars: DataFrame) -> DataFrame:
    """2-bar volume average, 20-bar average of those, and the 5-bar volume high."""
    step = bars.select(
        "quote", "date", "volume",
        roll("avg", "volume", 2, by_quote()).alias("volume_sma_s"),
        roll("max", "volume", 5, by_quote()).alias("volume_break_h"),
    )
    return step.select(
        "quote", "date", "volume_sma_s",
        roll("avg", "volume_sma_s", 20, by_quote()).alias("volume_sma_l"),
        "volume_break_h",
    )


def candles(bars: DataFrame) -> DataFrame:
    """Candle body, wicks and direction; an unchanged bar is both down and volume-up."""
    body_low = F.least("open", "close")
    body_high = F.greatest("open", "close")
    both = F.col("open").isNotNull() & F.col("close").isNotNull()
    body_low = F.when(both, body_low)
    body_high = F.when(both, body_high)
    return bars.select(
        "quote", "date",
        body_low.alias("body_low"),
        body_high.alias("body_high"),
        (F.col("high") - body_high).alias("upper_wick"),
        (body_low - F.col("low")).alias("lower_wick"),
        (F.col("open") >= F.col("close")).alias("is_down"),
        (F.col("close") >= F.col("open")).alias("volume_up"),
    )


def support_resistance(snapshot: DataFrame) -> DataFrame:
    """Two price bands per bar, in force from its date on, weighted by relative volume.

    Resistance spans ``max(open, close)`` to ``high``; support spans ``low`` to
    ``min(open, close)``; weight is ``volume / max(volume of the quote) / 8``.
    """
    both = F.col("open").isNotNull() & F.col("close").isNotNull()
    top = F.when(both, F.greatest("open", "close"))
    bottom = F.when(both, F.least("open", "close"))
    vmax = F.max("volume").over(Window.partitionBy("quote"))
    weight = div(div(F.col("volume"), vmax), F.lit(8.0))
    bands = F.array(
        F.struct(F.lit("resistance").alias("kind"), top.alias("price_from"), F.col("high").alias("price_to")),
        F.struct(F.lit("support").alias("kind"), F.col("low").alias("price_from"), bottom.alias("price_to")),
    )
    return snapshot.select("quote", "date", weight.alias("weight"), F.inline(bands)).select(
        "quote", "date", "kind", "price_from", "price_to", "weight"
    )


def trend_line(snapshot: DataFrame) -> DataFrame:
    """Straight line from the oldest to the newest close of each quote's snapshot."""
    whole = Window.partitionBy("quote")
    pos = F.row_number().over(by_quote()) - 1
    m = F.count(F.lit(1)).over(whole)
    c_old = F.min_by("close", "date").over(whole)
    c_new = F.max_by("close", "date").over(whole)
    trend = F.when(m == 1, c_new).otherwise(c_old + div((c_new - c_old) * pos, m - 1))
    return snapshot.select("quote", "date", trend.alias("trend"))
