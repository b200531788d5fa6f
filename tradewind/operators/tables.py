"""Generic table upkeep: append by name, keep the last row per key, retain the newest
rows, and update, delete or look up rows by key.

These are the building blocks of the log and sheet jobs; each is one DataFrame
expression, so it runs wherever the table lives and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union keeping duplicates, aligned on column names; absent columns are null."""
    return a.unionByName(b, allowMissingColumns=True)


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one that comes last in ``order`` (a map-side combining aggregate)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def retain_last(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The ``n`` rows that come last in ``order`` (a top-k bounded by ``n``)."""
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def lookup_by_key(df: DataFrame, key: str, value, order: str) -> DataFrame:
    """The first row (smallest ``order``) whose ``key`` equals ``value``, or nothing."""
    return df.where(F.col(key) == F.lit(value)).orderBy(order).limit(1)


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Every row whose ``key`` is not among ``keys[key]``, unchanged."""
    return df.join(keys.select(key).distinct(), key, "left_anti")


def update_by_key(df: DataFrame, updates: DataFrame, key: str, column: str, order: str) -> DataFrame:
    """Sets ``column`` to ``updates.value`` on the first row (smallest ``order``) of each
    key in ``updates``; unknown keys, and an unknown column, change nothing."""
    if column not in df.columns:
        return df
    firsts = df.join(updates.select(key).distinct(), key, "left_semi").groupBy(key).agg(
        F.min(order).alias(order)
    )
    targets = firsts.join(updates.select(key, F.col("value").alias("_new")), key).select(
        order, "_new", F.lit(True).alias("_hit_mark")
    )
    joined = df.join(targets, order, "left")
    hit = F.col("_hit")
    new = F.col("_new").cast(df.schema[column].dataType)
    return joined.withColumn("_hit", F.col("_hit_mark").isNotNull()).select(
        *[(F.when(hit, new).otherwise(F.col(c)) if c == column else F.col(c)).alias(c) for c in df.columns]
    )
