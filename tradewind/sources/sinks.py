"""Writers: versioned tables, keyed JSON documents and per-symbol CSV folders.

Stores that a job replaces or rewrites (the bar store, the signal log, the tick
log, the subscriber sheet, the index log, quarantines and exports) are written
as a new version directory next to the previous ones, never over a version that
may be read; readers take the newest (:func:`latest_version`). Writers never
delete existing data.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def new_version_path(base: str) -> str:
    """A fresh version directory under ``base``: sortable by time, unique per run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(base, f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as a new version of the table at ``base`` and returns its path."""
    path = new_version_path(base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest version under ``base`` whose write finished (listed through the Hadoop file system)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    for name in sorted((n for n in names if n.startswith(VERSION_PREFIX)), reverse=True):
        path = os.path.join(base, name)
        if exists(spark, os.path.join(path, "_SUCCESS")):
            return path
    return None


def newest(spark: SparkSession, base: str, first: DataFrame) -> DataFrame:
    """The newest finished version under ``base``, or ``first`` while there is none; with the columns of ``first``."""
    path = latest_version(spark, base)
    return spark.read.parquet(path).select(*first.columns) if path else first


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (through the Hadoop file system)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def files_by_partition(spark: SparkSession, base: str, column: str) -> dict[int, int]:
    """Number of data files in each ``<column>=<number>`` folder of the table at ``base``."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[int, int] = {}
    if fs.exists(hpath):
        for folder in fs.listStatus(hpath):
            name = folder.getPath().getName()
            if folder.isDirectory() and name.startswith(f"{column}="):
                files = [f.getPath().getName() for f in fs.listStatus(folder.getPath())]
                found[int(name.split("=")[1])] = sum(not f.startswith(("_", ".")) for f in files)
    return found


def write_keyed_json(df: DataFrame, key: str, path: str) -> None:
    """Saves a table as one JSON object keyed by ``key``, whose values are unique and not null.

    The rows are sorted across tasks and each writes its own part, one entry to a line. The parts
    joined in the order of their names are the document.
    """
    first, last = df.agg(F.min(key), F.max(key)).first()
    if first is None:
        df.sparkSession.createDataFrame([("{}",)], "value string").write.mode("errorifexists").text(path)
        return
    others = [c for c in df.columns if c != key]
    # a JSON string literal for the key: the single element of a one-item array
    name = F.regexp_replace(F.to_json(F.array(F.col(key).cast("string"))), r"^\[|\]$", "")
    comma = F.when(F.col(key) == F.lit(last), "").otherwise(",")
    entry = F.concat(name, F.lit(":"), F.to_json(F.struct(*others)), comma)
    lines = F.array_compact(F.array(F.when(F.col(key) == F.lit(first), "{"), entry, F.when(F.col(key) == F.lit(last), "}")))
    ordered = df.select(F.col(key).alias("_k"), lines.alias("_lines")).repartitionByRange("_k").sortWithinPartitions("_k")
    ordered.select(F.explode("_lines").alias("value")).write.mode("errorifexists").text(path)


def read_keyed_json(
    spark: SparkSession, path: str, key: str, value_schema: StructType, entry_per_line: bool = False
) -> DataFrame:
    """Reads a keyed JSON object back into one row per key.

    With ``entry_per_line``, as :func:`write_keyed_json` lays it out, every task reads its own part;
    otherwise ``path`` is one document of any layout and read whole.
    """
    text = spark.read.text(path, wholetext=not entry_per_line)
    if entry_per_line:
        entry = F.regexp_replace("value", ",$", "")
        text = text.where(~F.col("value").isin("{", "}", "{}")).select(F.concat(F.lit("{"), entry, F.lit("}")).alias("value"))
    parsed = text.select(F.explode(F.from_json("value", f"map<string,{value_schema.simpleString()}>")).alias(key, "_v"))
    return parsed.select(key, *[F.col(f"_v.{f.name}").alias(f.name) for f in value_schema.fields])


def write_symbol_folders(bars: DataFrame, path: str) -> None:
    """Exports bars as one CSV folder per symbol (``quote=<symbol>/``) into a new folder."""
    bars.repartition("quote").write.mode("errorifexists").partitionBy("quote").option("header", True).csv(path)
