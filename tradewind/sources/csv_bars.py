"""Per-symbol CSV bar files: ``<symbol>.csv`` (or a long-history ``<symbol>.BK.csv``) per file.

The symbol is the file name without a known suffix, so codes containing dots
survive. Prices are read with a declared schema; text that is not a number
becomes null, as does NaN.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.numeric import nan_to_null

# File name endings removed to get the symbol, longest first.
KNOWN_SUFFIXES = [".BK.csv", ".csv"]

CSV_PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def symbol_from_file(name: F.Column, suffixes: list[str] = KNOWN_SUFFIXES) -> F.Column:
    """The file name without the first matching suffix."""
    cases = None
    for suffix in suffixes:
        stripped = F.substring(name, F.lit(1), F.length(name) - F.lit(len(suffix)))
        cases = (F.when(name.endswith(suffix), stripped) if cases is None else cases.when(name.endswith(suffix), stripped))
    return cases.otherwise(name)


def read_bars_csv(
    spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd", glob: str = "*.csv"
) -> DataFrame:
    """Bars from a folder of per-symbol CSV files with a header row.

    Expected columns: ``date, open, high, low, close, adj_close, volume`` (names
    matched case-insensitively); a missing ``adj_close`` becomes the close.
    """
    raw = (
        spark.read.option("header", True).option("pathGlobFilter", glob).option("inferSchema", False)
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("_file"))
    )
    cols = {c.lower(): c for c in raw.columns}
    prices = {}
    for c in CSV_PRICE_COLUMNS:
        src = cols.get(c) or cols.get(c.replace("_", " ")) or cols.get(c.replace("_", ""))
        prices[c] = nan_to_null(F.col(src).try_cast("double")) if src else None
    if prices["adj_close"] is None:
        prices["adj_close"] = prices["close"]
    date_col = cols.get("date")
    return raw.select(
        symbol_from_file(F.col("_file")).alias("quote"),
        F.try_to_timestamp(F.col(date_col), F.lit(date_format)).cast("date").alias("date"),
        *[(prices[c] if prices[c] is not None else F.lit(None).cast("double")).alias(c) for c in CSV_PRICE_COLUMNS],
    )


def write_bars_csv(bars: DataFrame, path: str, suffix: str = KNOWN_SUFFIXES[0]) -> None:
    """Writes each symbol's bars, oldest first, as the one file ``<symbol><suffix>`` of the new folder ``path``.

    Missing values are written as ``null``. Spark writes one part for each symbol, which is
    then renamed; the number of renames is the number of symbols.
    """
    spark = bars.sparkSession
    names = dict(zip(["date", *CSV_PRICE_COLUMNS], ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]))
    parts = os.path.join(path, "_parts")
    (
        bars.repartition("quote").sortWithinPartitions("quote", "date")
        .select("quote", *[F.col(c).alias(name) for c, name in names.items()])
        .write.mode("errorifexists").partitionBy("quote").option("header", True).option("nullValue", "null")
        .option("dateFormat", "yyyy-MM-dd").option("maxRecordsPerFile", 0).csv(parts)
    )
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in files.listStatus(hadoop(parts)):
        if folder.isDirectory():
            symbol = unquote(folder.getPath().getName().removeprefix("quote="))
            (part,) = [f.getPath() for f in files.listStatus(folder.getPath())]
            files.rename(part, hadoop(path, f"{symbol}{suffix}"))
    files.delete(hadoop(parts), True)
