"""Removal of line runs that an earlier document already has.

Every line becomes a number, and every line of a document begins a suffix of its
number sequence. Suffixes are compared by prefix doubling: the name of the first
2^(k+1) lines of a suffix is made from the names of its first 2^k lines and of the
2^k after them. Suffixes with one name form a longest-common-prefix interval of at
least that length. Each round only goes on with names that still occur repeatedly,
and the rounds end when none does.

A run of any length is named by two runs of a power of two, one from its start and
one up to its end. Every repeated run of ``MIN_WORDS`` words is made of the shortest such runs
from each of its lines on, and up to each of its lines. These are named and looked up. Of equal
ones the first document's stays, and the lines that later ones cover are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.text import read_documents, stored

# Shorter repeated passages, such as a licence line, are left alone.
MIN_WORDS = 50
BLANKS = " \t\x0b\f\r"


def numbered_lines(docs: DataFrame) -> DataFrame:
    """(row, doc_id, line, pos, name, words): the lines with words, ``pos`` counting only those.

    A text without any has one row with a null ``pos``.
    """
    trimmed = F.transform(
        F.split("text", "\n"), lambda t, i: F.struct(F.btrim(t, F.lit(BLANKS)).alias("text"), i.alias("line")))
    worded = F.filter(trimmed, lambda t: t["text"] != "")
    # numbered before they are exploded, so that a document's lines share its number
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.select("row", "doc_id", F.posexplode_outer(worded).alias("pos", "_line")).select(
        "row", "doc_id", F.col("_line.line").alias("line"), "pos", F.xxhash64("_line.text").alias("name"),
        F.size(F.split("_line.text", r"[\x20\x09-\x0D]+")).alias("words"))


def with_repeats(named: DataFrame) -> DataFrame:
    """``named`` restricted to repeated names, with ``later`` for all but the first occurrence."""
    place = F.struct("doc_id", "row", "pos")
    repeats = stored(
        named.groupBy("name").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where(F.col("_first") != F.col("_last")).select("name", "_first"), "repeated-names")
    return stored(named.join(repeats, "name").withColumn("later", place != F.col("_first")).drop("_first"), "suffixes")


def _at(column: str, distance: int) -> Column:
    """``column`` of the same document's line ``distance`` further on, if it is among the rows."""
    ahead = Window.partitionBy("row").orderBy("pos").rangeBetween(distance, distance)
    return F.first(column).over(ahead)


def repeated_names(lines: DataFrame) -> DataFrame:
    """(row, pos, length, name) of the runs of 1, 2, 4, ... lines that occur repeatedly."""
    level, length, names = with_repeats(lines.select("row", "doc_id", "pos", "name")), 1, None
    while True:
        found = level.select("row", "pos", F.lit(length).alias("length"), "name")
        names = found if names is None else names.unionByName(found)
        level = with_repeats(
            level.select("row", "doc_id", "pos", "name", _at("name", length).alias("_next"))
            .where(F.col("_next").isNotNull())
            .select("row", "doc_id", "pos", F.xxhash64("name", "_next").alias("name")))
        if level.isEmpty():
            return names
        length *= 2


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(row, doc_id, pos, end) of the shortest runs of ``min_words`` words from and up to each line."""
    document = Window.partitionBy("row")
    placed = lines.select(
        "row", "doc_id", "pos", "words", F.sum("words").over(document.orderBy("pos")).alias("after"),
        F.sum("words").over(document).alias("total"), (F.max("pos").over(document) + 1).alias("n")
    ).withColumn("before", F.col("after") - F.col("words"))
    # the words before the next line are those after this one
    next_line = F.min("pos").over(document.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    line_before = F.max("pos").over(document.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words))
    runs = placed.select(
        "row", "doc_id", "pos",
        F.coalesce(next_line, F.when(F.col("total") - F.col("before") >= min_words, F.col("n"))).alias("_end"),
        F.coalesce(line_before + 1, F.when(F.col("after") >= min_words, 0)).alias("_start"))
    both = F.array(F.struct("pos", F.col("_end").alias("end")), F.struct(F.col("_start").alias("pos"), (F.col("pos") + 1).alias("end")))
    return runs.select("row", "doc_id", F.inline(both)).where(F.col("pos").isNotNull() & F.col("end").isNotNull()).distinct()


def later_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(row, pos, end) of runs of ``min_words`` words that an earlier document, or place, has too."""
    names = stored(repeated_names(lines), "run-names")
    n_lines = F.col("end") - F.col("pos")
    # the greatest power of two that fits, from the number of binary digits
    length = F.pow(F.lit(2), F.length(F.bin(n_lines.cast("long"))) - 1).cast("int")
    runs = shortest_runs(lines, min_words).withColumn("length", length)
    ending = names.toDF("_row", "_pos", "_length", "_last")
    named = runs.join(names, ["row", "pos", "length"]).join(
        ending, (F.col("row") == F.col("_row")) & (F.col("length") == F.col("_length")) & (F.col("end") - F.col("length") == F.col("_pos")))
    return with_repeats(named.select(
        "row", "doc_id", "pos", "end", F.xxhash64(n_lines, "name", "_last").alias("name"))).where("later").select("row", "pos", "end")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed_lines) of every document.

    ``n_lines`` counts the lines with words and ``removed_lines`` lists the numbers of
    those to remove, from 0 in the text cut at line breaks. Blank lines neither break
    a run nor count. The first copy, by doc_id, stays whole; of repeated rows the first
    one read does. Null and empty texts have no lines. An empty table gives no rows.
    """
    lines = stored(numbered_lines(docs), "lines")
    worded = lines.where(F.col("pos").isNotNull())
    longest = later_runs(worded, min_words).groupBy("row", "pos").agg(F.max("end").alias("end"))
    so_far = Window.partitionBy("row").orderBy("pos")
    # each run covers the lines up to the next one's start
    reach = F.max("end").over(so_far)
    covering = longest.select("row", "pos", F.least(reach, F.coalesce(F.lead("pos").over(so_far), reach)).alias("end"))
    removed = covering.select("row", F.explode(F.sequence("pos", F.col("end") - 1)).alias("pos"), F.lit(True).alias("removed"))
    return lines.join(removed, ["row", "pos"], "left").groupBy("row", "doc_id").agg(
        F.count("pos").alias("n_lines"), F.count("removed").alias("n_removed"),
        F.sort_array(F.collect_list(F.when(F.col("removed"), F.col("line")))).alias("removed_lines"),
    ).drop("row")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text``; ``doc_id`` must be unique."""
    removed = repeated_lines(docs, min_words).where("n_removed > 0").select(
        F.col("doc_id").alias("_id"), F.col("removed_lines").alias("_removed"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda t, i: ~F.array_contains("_removed", i)), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    return docs.join(removed, F.col("doc_id") == F.col("_id"), "left").withColumn("text", text).drop("_id", "_removed")


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of every stored document."""
    return repeated_lines(read_documents(spark, folder))
