"""Word and table helpers shared by the text operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import scratch_path

# A word is a run of anything but the ASCII white space characters.
SPACE_CHARS = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE_CHARS}]+"
# Folders written by ``stored`` for the innermost ``outcome`` under way.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One text table of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared scratch folder and read back.

    Cuts the lineage, lets several later steps share one result, and gives the
    optimizer the true size when it picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def outcome(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, stored; the tables that ``build`` itself stored on the way are removed.

    Steps that follow each other then need the disk for one step's tables, not for all.
    """
    token = _written.set(passing := [])
    try:
        df = build()
    finally:
        _written.reset(token)
    result = stored(df, name)
    spark = df.sparkSession
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(inner != "", F.split(inner, rf"[{SPACE_CHARS}]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words, as a long."""
    return F.size(words_of(text)).cast("long")


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and every other letter as it is."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def fold_of(doc_id: Column, n: int) -> Column:
    """The document's fold from 0 to n-1, by the CRC-32 of its id's decimal text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(n)
