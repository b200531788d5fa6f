"""Running ("scan") aggregates that stay parallel when one key holds a large share of rows.

A running maximum or "last value so far" over one key ordered by a sequence
number is normally a window partitioned by the key, which puts a hot key in a
single task. Here the sequence is cut into fixed-size buckets: the scan runs
inside each (key, bucket) partition, each partition is summarised by one row,
a second window scans those summaries per key (one row per bucket, so small),
and the carried value is joined back. A hot key is spread over as many tasks as
it has buckets.

Input frames are expected to be partitioned by (keys, bucket) already
(:func:`partition_by_bucket`), so the scans add no exchange of the full data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers per bucket: rows of one key within a bucket are scanned by one task.
DEFAULT_BUCKET = 1_000_000


def with_bucket(df: DataFrame, order_col: str, bucket_size: int, name: str = "_bucket") -> DataFrame:
    """Adds the bucket of ``order_col`` (an integer sequence)."""
    return df.withColumn(name, F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))


def partition_by_bucket(
    df: DataFrame, keys: list[str], order_col: str, bucket_size: int, bucket: str = "_bucket"
) -> DataFrame:
    """Buckets ``df`` and partitions it by (keys, bucket) once.

    Rows repeated with the same ``order_col`` (copies) land in the same
    partition and are reduced to one there, without a shuffle of their own.
    Later scans of this module reuse the partitioning.
    """
    placed = with_bucket(df, order_col, bucket_size, bucket).repartition(*keys, bucket)
    copies = Window.partitionBy(*keys, bucket, order_col).orderBy(order_col)
    return (
        placed.withColumn("_copy", F.row_number().over(copies))
        .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys, bucket, order_col)))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def max_before(
    df: DataFrame, keys: list[str], order_col: str, value: str, out: str, bucket: str = "_bucket"
) -> DataFrame:
    """``out`` = max of ``value`` over the key's rows with a smaller ``order_col`` (null if none)."""
    inner = Window.partitionBy(*keys, bucket).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_inner_max", F.max(value).over(inner))
    # summarised from the scanned rows, so both branches share one exchange
    summary = scanned.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, bucket, F.max("_bucket_max").over(across).alias("_carried_max"))
    joined = scanned.join(carried, [*keys, bucket], "left")
    return joined.withColumn(out, F.greatest("_inner_max", "_carried_max")).drop("_inner_max", "_carried_max")


def last_before(
    df: DataFrame, keys: list[str], order_col: str, value: str, out: str, bucket: str = "_bucket"
) -> DataFrame:
    """``out`` = the last non-null ``value`` among the key's rows with a smaller ``order_col``."""
    inner = Window.partitionBy(*keys, bucket).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_inner_last", F.last(value, ignorenulls=True).over(inner))
    ordering: Column = F.when(F.col(value).isNotNull(), F.col(order_col))
    summary = scanned.groupBy(*keys, bucket).agg(F.max_by(value, ordering).alias("_bucket_last"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys, bucket, F.last("_bucket_last", ignorenulls=True).over(across).alias("_carried_last")
    )
    joined = scanned.join(carried, [*keys, bucket], "left")
    return joined.withColumn(out, F.coalesce("_inner_last", "_carried_last")).drop("_inner_last", "_carried_last")
