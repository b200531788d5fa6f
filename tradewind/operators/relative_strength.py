"""Price change of every symbol against the market index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import div, r2

SPANS = ["3m", "6m", "ytd"]


def agreed_figures(index_log: DataFrame) -> DataFrame:
    """One row per date of the index log. Equal rows count once; a date whose rows disagree is left out."""
    figures = F.struct(*[f"pct_{span}" for span in SPANS])
    return index_log.groupBy("date").agg(F.min(figures).alias("_low"), F.max(figures).alias("_high")).where(
        F.col("_low") == F.col("_high")).select("date", F.col("_low").alias("index"))


def relative_strength(bars: DataFrame, index_log: DataFrame) -> DataFrame:
    """Each symbol's 3-month, 6-month and year-to-date change, and its lead over the index, in percent.

    One row per index date and symbol with a bar of that date; ``bars`` has one row per
    symbol and date. A change starts from the symbol's latest close up to 3 or 6
    calendar months before, or of an earlier year. It is null without such a bar, if
    either close is null or if the earlier one is 0.

    Every bar is laid in its symbol's date order together with the days that are asked
    about, so one pass over a symbol finds all the earlier closes.
    """
    day = F.col("date")
    starts = {"3m": F.add_months(day, -3), "6m": F.add_months(day, -6), "ytd": F.date_sub(F.trunc(day, "year"), 1)}

    def event(at: Column, span: str | None) -> Column:
        # a bar comes before the questions about its day
        bar = F.struct("close") if span is None else F.lit(None).cast("struct<close: double>")
        return F.struct(at.alias("at"), F.lit(span or "").alias("span"), bar.alias("bar"))

    own = F.array(event(day, None))
    asked = F.array(*[event(at, span) for span, at in starts.items()])
    events = bars.select("quote", "date", "close").join(agreed_figures(index_log), "date", "left").select(
        "quote", "date", "close", "index", F.inline(F.when(F.col("index").isNull(), own).otherwise(F.concat(own, asked))))
    so_far = Window.partitionBy("quote").orderBy("at", "span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    based = events.withColumn("base", F.last("bar", ignorenulls=True).over(so_far)["close"]).where("span != ''")
    changes = based.groupBy("quote", "date").agg(
        F.first("close").alias("close"), F.first("index").alias("index"),
        *[F.max(F.when(F.col("span") == span, F.col("base"))).alias(f"base_{span}") for span in SPANS])
    percent = {f"pct_{s}": r2(div(F.col("close") - F.col(f"base_{s}"), f"base_{s}") * F.lit(100.0)) for s in SPANS}
    return changes.withColumns(percent).select(
        "date", "quote", "close", *percent, *[r2(F.col(f"pct_{s}") - F.col("index")[f"pct_{s}"]).alias(f"excess_{s}") for s in SPANS])
