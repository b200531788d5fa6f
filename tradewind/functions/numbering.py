"""Numbering of sorted rows without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import cut_lineage

# monotonically_increasing_id counts a partition's rows in its lower 33 bits
_ROWS = 1 << 33


def number_in_order(df: DataFrame, within: str, order: list[Column], name: str = "seq") -> DataFrame:
    """Adds each row's position, from 1, in ``order`` among the rows with the same ``within``.

    The rows are sorted across partitions and stored, each partition numbers its own, and the
    counts of the partitions before it are added.
    """
    by = [F.col(within).asc(), *order]
    placed = cut_lineage(df.repartitionByRange(*by).sortWithinPartitions(*by)).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id() % _ROWS})
    parts = placed.groupBy(within, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(within, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return placed.join(offsets, [within, "_part"]).withColumn(name, F.col("_row") + F.col("_offset")).select(*df.columns, name)
