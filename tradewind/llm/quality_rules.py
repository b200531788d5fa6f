"""Quality rules: lines shared by many documents of a host, and documents depleted without them.

Menus, notices and standard openings recur over the documents of one host. Each
line is normalised and hashed, and the distinct documents that hold it are
counted per host. Lines above the limit are removed; a document that keeps too
small a share of its text is rejected. Simple counts of the text itself reject
very short and very repetitive documents.

Exact copies of a text must not make its lines look like boilerplate, since choosing
among copies is another step's work. So documents with one text count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import read_documents, stored, words_of

# Distinct texts of one host that may share a line.
MAX_LINE_DOCUMENTS = 12
# Least share of its characters that a document keeps once the shared lines are gone.
MIN_KEPT_SHARE = 0.2
# Fewer words than this fail a document, and so do repeated three-word windows over half of it.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[^#*$%&|<>]+"


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that the text holds at least twice.

    Most texts repeat no window, which a count of distinct hashes shows. In the
    others every window becomes its hash and its position. Sorting them puts equal windows side
    by side, and the repeated positions, sorted again, give the words they cover.
    """
    hashed = docs.withColumn(
        "_hashes",
        F.expr("""CASE WHEN size(_words) >= 3 THEN transform(sequence(0, size(_words) - 3),
            i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) ELSE array() END"""),
    )
    windows = hashed.withColumn(
        "_keys",
        F.expr("""CASE WHEN size(array_distinct(_hashes)) < size(_hashes)
            THEN sort_array(transform(_hashes, (h, i) -> struct(h AS h, i AS i))) END"""),
    )
    repeated = windows.withColumn(
        "_at",
        F.expr("""coalesce(sort_array(transform(
            filter(_keys, (k, i) -> k.h = get(_keys, i + 1).h OR k.h = get(_keys, i - 1).h), k -> k.i)), array())"""),
    )
    covered = F.expr("aggregate(transform(_at, (p, i) -> least(3L, coalesce(CAST(get(_at, i + 1) - p AS BIGINT), 3L))), 0L, (a, x) -> a + x)")
    return repeated.withColumn("n_repeat_words", covered)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (row, doc_id, text) with the counts of each text and ``base_failed``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    counted = _repeated_words(docs.select("row", "doc_id", "text", words_of(F.col("text")).alias("_words")))
    n_words = F.size("_words").cast("long")
    return counted.select(
        "row", "doc_id",
        F.length(text).alias("n_chars"),
        n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < MIN_WORDS) | (F.col("n_repeat_words") * 100 > n_words * MAX_REPEAT_PERCENT)).alias("base_failed"),
    )


def document_lines(docs: DataFrame) -> DataFrame:
    """(row, at, content, host, line, line_chars): every line with a word, normalised and hashed.

    Case and outer white space do not make a line another one.
    """
    lines = docs.where(F.col("text").isNotNull()).select(
        "row", F.xxhash64("text").alias("content"), F.xxhash64("source").alias("host"),
        F.posexplode(F.split(F.lower("text"), "\n")).alias("at", "_line"))
    trimmed = F.btrim("_line", F.lit(" \t\x0b\f\r"))
    return lines.where(trimmed != "").select(
        "row", "at", "content", "host", F.xxhash64(trimmed).alias("line"), F.length("_line").alias("line_chars"))


def shared_lines(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(row, at, host, line, line_chars) of the lines that more than ``max_documents`` documents of the host hold.

    ``docs`` is (row, source, text). Exact copies count as one document.
    """
    lines = document_lines(docs)
    # stored, so that Spark sees a list's true size and broadcasts it only when small
    frequent = stored(
        lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_documents)
        .select("host", "line"), "frequent-lines")
    held = stored(lines.join(frequent, ["host", "line"], "left_semi"), "held-lines")
    shared = stored(
        held.groupBy("host", "line", "content").agg(F.lit(1).alias("_seen"))
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_documents"))
        .where(F.col("n_documents") > max_documents).select("host", "line"), "shared-lines")
    return held.join(shared, ["host", "line"], "left_semi")


def quality_rules(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS,
                  min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``shared_chars`` and ``kept``.

    Null and empty texts have no words and fail. A null source counts as a host
    of its own. Different texts under one ``doc_id``, or without one, are judged
    each by itself. An empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "source", "text").alias("row"))
    # repeated rows share their key, so each of their lines counts once
    depleted = shared_lines(rows, max_documents).dropDuplicates(["row", "at"]).groupBy("row").agg(
        F.sum("line_chars").alias("_shared_chars"))
    judged = text_counts(rows).join(depleted, "row", "left")
    shared_chars = F.coalesce("_shared_chars", F.lit(0))
    left_share = (F.col("n_chars") - shared_chars) >= F.col("n_chars") * F.lit(min_kept_share)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & left_share).alias("kept"), shared_chars.alias("shared_chars"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every stored document."""
    return quality_rules(read_documents(spark, folder))
