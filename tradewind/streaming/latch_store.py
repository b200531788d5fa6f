"""Alert latch of a poll stream that goes on from stored summaries.

Polls are stored by ranges of their sequence number. A range is scanned once, and what
later ranges need to know about it is kept as one row for each symbol and preset: its earliest
and latest stamp and its last signal. A run scans only the ranges that got new polls, and
those later ones in which a changed latest stamp can make polls late. Everything else is
answered from what is stored:

- ``turns``: the polls of a range whose signal differs from the one before. Whether the first of
  them alerts follows from the last signal of the earlier ranges.
- ``minutes``: the last poll of each minute.

The result doesn't depend on the order in which polls arrive or on how often a run breaks off.
Summaries belong to one watchlist; another list starts its own from the stored polls.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradewind.functions.joins import bounded_side
from tradewind.functions.scan import partition_by_bucket
from tradewind.operators import intraday as I
from tradewind.session import cut_lineage
from tradewind.sources import sinks

KEY = I.KEY
SUMMARY = ("quote string, preset string, range long, scan string, n_files int, first_ts timestamp_ntz, "
           "last_ts timestamp_ntz, carried_ts timestamp_ntz, last_seq long, last_signal string")
TURN_COLUMNS = [*KEY, "seq", "ts", "last", "breakout_l", "_valid", "_inner"]


class LatchStore:
    """Stored polls under ``polls`` and the summaries of one watchlist under ``folder``."""

    def __init__(self, spark: SparkSession, polls: str, folder: str, watch: DataFrame, schema: StructType, range_size: int):
        self.spark, self.polls, self.schema, self.range_size = spark, polls, schema, range_size
        self.watch = watch.select(*KEY, *I.LEVEL_COLUMNS)
        # the same list finds its summaries again, whatever the order of its rows
        name = self.watch.agg(F.hex(F.bit_xor(F.xxhash64(*self.watch.columns)))).first()[0]
        self.folder = os.path.join(folder, f"watchlist-{name or 'empty'}")

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def summaries(self) -> DataFrame:
        """One row for each scanned range, without a key, and one for each key seen in it."""
        return sinks.newest(self.spark, self._path("ranges"), self.spark.createDataFrame([], SUMMARY))

    def _signals(self, ranges: list[int]) -> DataFrame:
        """The signals of the ranges' polls, partitioned by key and range and stored once."""
        schema = StructType([*self.schema.fields, StructField("range", LongType())])
        polls = self.spark.read.schema(schema).parquet(self.polls) if ranges else self.spark.createDataFrame([], schema)
        found = I.with_signal(I.enrich(I.session_ticks(polls.where(F.col("range").isin(ranges))), self.watch))
        return cut_lineage(partition_by_bucket(found, KEY, "seq", self.range_size, "range"))

    def update(self) -> list[int]:
        """Scans the ranges with new polls and those they change; returns the scanned ranges."""
        known = self.summaries()
        counted = {r["range"]: r["n_files"] for r in known.where("quote IS NULL").select("range", "n_files").collect()}
        files = sinks.files_by_partition(self.spark, self.polls, "range")
        touched = sorted(r for r, n in files.items() if counted.get(r) != n)
        if not touched:
            return []
        signals = self._signals(touched)
        stamps = signals.groupBy(*KEY, "range").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        others = known.where(F.col("quote").isNotNull() & ~F.col("range").isin(touched))
        every = stamps.withColumn("old_ts", F.lit(None).cast("timestamp_ntz")).unionByName(
            others.select(*KEY, "range", "first_ts", "last_ts", F.col("carried_ts").alias("old_ts")))
        before = Window.partitionBy(*KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        carried = cut_lineage(every.withColumn("carried_ts", F.max("last_ts").over(before)))
        # a poll is late up to the latest earlier stamp, so a change below a range's first stamp is none
        changed = ~F.col("carried_ts").eqNullSafe(F.col("old_ts")) & (F.greatest("carried_ts", "old_ts") >= F.col("first_ts"))
        late = [r["range"] for r in carried.where(changed & ~F.col("range").isin(touched)).select("range").distinct().collect()]
        if late:
            signals = signals.unionByName(self._signals(late))
        self._scan(signals, carried, known, sorted({*touched, *late}), files)
        return sorted({*touched, *late})

    def _scan(self, signals: DataFrame, carried: DataFrame, known: DataFrame, ranges: list[int], files: dict[int, int]) -> None:
        scan = f"s{uuid.uuid4().hex}"
        inside = Window.partitionBy(*KEY, "range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        rows = signals.withColumn("_max_ts", F.max("ts").over(inside)).join(
            carried.select(*KEY, "range", "carried_ts", "first_ts", "last_ts"), [*KEY, "range"])
        late = F.coalesce(F.col("ts") <= F.greatest("_max_ts", "carried_ts"), F.lit(False))
        rows = rows.withColumn("_valid", F.when(~late & F.col("signal").isin("Entry", "Exit"), F.col("signal")))
        rows = cut_lineage(rows.withColumn("_inner", F.last("_valid", ignorenulls=True).over(inside)))
        turns = rows.where(F.col("_valid").isNotNull() & ~F.col("_valid").eqNullSafe(F.col("_inner")))
        turns.select("range", *TURN_COLUMNS).write.mode("errorifexists").parquet(self._path(f"turns/scan={scan}"))
        I.minute_snapshot(rows, ["range"]).drop("day").write.mode("errorifexists").parquet(self._path(f"minutes/scan={scan}"))
        valid_seq = F.when(F.col("_valid").isNotNull(), F.col("seq"))
        found = rows.groupBy(*KEY, "range").agg(
            F.first("first_ts").alias("first_ts"), F.first("last_ts").alias("last_ts"), F.first("carried_ts").alias("carried_ts"),
            F.max(valid_seq).alias("last_seq"), F.max_by("_valid", valid_seq).alias("last_signal"))
        scanned = self.spark.createDataFrame([(r, files[r]) for r in ranges], "range long, n_files int")
        new = scanned.unionByName(found, allowMissingColumns=True).withColumn("scan", F.lit(scan))
        kept = known.where(~F.col("range").isin(ranges))
        columns = [f.split(" ")[0] for f in SUMMARY.split(", ")]
        sinks.write_version(kept.unionByName(new).select(*columns), self._path("ranges"))

    def _current(self, name: str) -> DataFrame | None:
        """The stored rows of each range's latest scan."""
        if not sinks.exists(self.spark, self._path(name)):
            return None
        latest = self.summaries().where("quote IS NULL").select("range", "scan")
        return self.spark.read.parquet(self._path(name)).join(bounded_side(latest), ["range", "scan"])

    def alerts(self, state: DataFrame) -> DataFrame:
        """Every alert so far, starting from the flags in ``state``."""
        turns = self._current("turns")
        if turns is None:
            nothing = F.lit(None).cast("string")
            turns = self._signals([]).withColumns({"_valid": nothing, "_inner": nothing})
        before = Window.partitionBy(*KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        earlier = self.summaries().where(F.col("quote").isNotNull()).select(
            *KEY, "range", F.last("last_signal", ignorenulls=True).over(before).alias("_carried"))
        scanned = turns.join(earlier, [*KEY, "range"], "left").withColumn("_prev_valid", F.coalesce("_inner", "_carried"))
        return I.alerts_from_scan(scanned, state)

    def flags(self, state: DataFrame) -> DataFrame:
        """The latch flags of every watched key after all polls."""
        last = self.summaries().where(F.col("quote").isNotNull())
        return I.flags_from_scan(last.select(*KEY, F.col("last_seq").alias("seq"), F.col("last_signal").alias("_valid")), state)

    def minutes(self) -> DataFrame:
        """The last poll of every minute so far."""
        found = self._current("minutes")
        return I.minute_snapshot(self._signals([]) if found is None else found.drop("range", "scan"))
