"""The single-pass backfill equals screening every run date's materialised snapshot."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from tradewind.operators import bars as B
from tradewind.operators import screening as S
from tradewind.operators.indicators import indicators_long, load_presets
from tradewind.plans import daily
from tradewind.sources.tables import BAR_COLUMNS, Tables


def replicated_snapshots(spark, folder, n_dates=25):
    """The screens of the latest dates, each from its own copy of every 101-bar snapshot."""
    t = Tables(spark, folder)
    bars, presets = B.clean_bars(t.daily_bars), load_presets(t.presets)
    dates = (
        t.daily_bars.select("date").distinct()
        .orderBy(F.col("date").desc()).limit(n_dates)
        .select(F.col("date").alias("rec_date"))
    )
    recent = B.trailing_bars(bars, None, S.SNAPSHOT_BARS + n_dates).drop("day")
    paired = recent.join(F.broadcast(dates), F.col("date") <= F.col("rec_date"))
    rank = F.row_number().over(Window.partitionBy("rec_date", "quote").orderBy(F.col("date").desc()))
    snap = (
        paired.withColumn("_rank", rank).where(F.col("_rank") <= S.SNAPSHOT_BARS)
        .withColumn("day", (F.lit(S.SNAPSHOT_BARS) - F.col("_rank")).cast("int")).drop("_rank")
    )
    ind = indicators_long(snap.select("rec_date", *BAR_COLUMNS, "day"), presets, ("rec_date", "quote"))
    return S.screen_rows(ind, F.col("rec_date"))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_backfill_equals_replicated_snapshots(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    fast = daily.screen_backfill(spark, folder).toPandas()
    direct = replicated_snapshots(spark, folder).toPandas()
    assert len(fast) > 0
    problems = diff(fast, direct, list(fast.columns))
    assert not problems, problems


def test_backfill_newest_date_equals_the_daily_screen(spark, sf001):
    backfill = daily.screen_backfill(spark, sf001)
    newest = backfill.agg({"rec_date": "max"}).first()[0]
    one_day = backfill.where(backfill.rec_date == newest).toPandas()
    screen = daily.daily_screen(spark, sf001, newest).toPandas()
    problems = diff(one_day, screen, list(screen.columns))
    assert not problems, problems
