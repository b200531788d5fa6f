"""Structured Streaming forms of the intraday jobs.

A stream stores the quote polls as they arrive, by ranges of their sequence number;
nothing is overwritten. The alert latch then scans only the ranges that changed and goes on from
stored summaries of the others (:mod:`tradewind.streaming.latch_store`). Results
do not depend on the order in which polls arrive, on how they are cut into batches or
on restarts, and no poll is too late to count.

Messages already in the outbox are not written again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from tradewind.functions.scan import DEFAULT_BUCKET, with_bucket
from tradewind.operators import intraday as I
from tradewind.operators.subscribers import refresh
from tradewind.session import cut_lineage, scratch_path
from tradewind.sources.sinks import exists, write_version
from tradewind.sources.tables import TICK_LOG_COLUMNS, Tables
from tradewind.streaming.latch_store import LatchStore

MESSAGE_KEY = ["id_name", "quote", "preset", "seq"]

TICK_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("ts", TimestampNTZType()), StructField("time", StringType()),
    StructField("hour", IntegerType()), StructField("minute", IntegerType()), StructField("quote", StringType()),
    *[StructField(c, DoubleType()) for c in ["last", "change", "change_pct", "prior", "open", "high", "low", "volume", "value"]],
])


def tick_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """``quote_ticks`` of a table folder as a stream (the folder may hold several part files)."""
    reader = spark.readStream.schema(TICK_SCHEMA).option("pathGlobFilter", "quote_ticks*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def store_polls(
    spark: SparkSession, folder: str, out_dir: str, files_per_trigger: int | None = None, range_size: int = DEFAULT_BUCKET
) -> str:
    """Stores all available new polls under ``out_dir`` by ranges of ``seq`` and returns their folder.

    A batch that is replayed after a break adds its polls again; readers count each ``seq`` once.
    """
    target = os.path.join(out_dir, "polls")

    def write(batch: DataFrame, batch_id: int) -> None:
        placed = with_bucket(batch, "seq", range_size, "range").repartition("range")
        placed.write.mode("append").partitionBy("range").parquet(target)

    query = (
        tick_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return target


def updated_latch(
    spark: SparkSession, folder: str, out_dir: str, files_per_trigger: int | None, range_size: int
) -> tuple[LatchStore, DataFrame]:
    """The latch after all available polls, and the flags it starts from."""
    t = Tables(spark, folder)
    watch = cut_lineage(I.watchlist(t.signal_log))
    polls = store_polls(spark, folder, out_dir, files_per_trigger, range_size)
    store = LatchStore(spark, polls, os.path.join(out_dir, "latch"), watch, TICK_SCHEMA, range_size)
    store.update()
    return store, I.latch_state(t.tick_log, watch)


def write_tick_log(spark: SparkSession, folder: str, out_dir: str, store: LatchStore, state: DataFrame) -> DataFrame:
    """Merges the minute snapshots into the tick log and writes it as a new version."""
    log = I.merge_tick_log(Tables(spark, folder).tick_log, store.minutes(), store.flags(state))
    return spark.read.parquet(write_version(log, os.path.join(out_dir, "tick_log"))).select(*TICK_LOG_COLUMNS)


def intraday_alert_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_trigger: int | None = None,
    range_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Streams the polls in and returns the routed, worded alerts of all polls so far.

    New messages go to the outbox under ``out_dir``, and the minute snapshots are merged
    into a new version of the tick log there.
    """
    out = out_dir or scratch_path(spark, "alert-stream")
    store, state = updated_latch(spark, folder, out, files_per_trigger, range_size)
    messages = I.routed_messages(store.alerts(state), refresh(Tables(spark, folder).subscribers))
    outbox = os.path.join(out, "outbox")
    sent = spark.read.schema(messages.schema).parquet(outbox) if exists(spark, outbox) else messages.limit(0)
    messages.join(sent, MESSAGE_KEY, "left_anti").write.mode("errorifexists").parquet(
        os.path.join(outbox, f"run={uuid.uuid4().hex[:12]}"))
    write_tick_log(spark, folder, out, store, state)
    return messages


def intraday_record_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_trigger: int | None = None,
    range_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Streams the polls in without routing; returns the merged tick log."""
    out = out_dir or scratch_path(spark, "record-stream")
    return write_tick_log(spark, folder, out, *updated_latch(spark, folder, out, files_per_trigger, range_size))


def tick_minute_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Streams polls into one row per (quote, day, hour, minute): the minute's last poll
    and its number of distinct polls, however late they arrive."""
    out = out_dir or scratch_path(spark, "minute-stream")
    stored = store_polls(spark, folder, out, files_per_trigger)
    polls = spark.read.schema(TICK_SCHEMA).parquet(stored) if exists(spark, stored) else spark.createDataFrame([], TICK_SCHEMA)
    polls = polls.dropDuplicates(["seq"])
    fields = ["seq", "ts", "last", "high", "low", "volume", "value"]
    minutes = polls.groupBy("quote", F.date_trunc("minute", "ts").alias("_minute")).agg(
        F.max_by(F.struct(*fields), F.struct("ts", "seq")).alias("r"), F.count(F.lit(1)).alias("n_polls"))
    return minutes.select(
        "quote", F.to_date("r.ts").alias("day"), F.hour("r.ts").alias("hour"), F.minute("r.ts").alias("minute"),
        *[F.col(f"r.{c}").alias(c) for c in fields], "n_polls")
