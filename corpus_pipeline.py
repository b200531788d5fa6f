"""Builds a training corpus from stored documents, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents that go on, with
their columns. ``run`` writes what a stage returns as Parquet and reads it back for
the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.decontamination import decontaminate
from tradewind.llm.mixing import mix_sources
from tradewind.llm.quality_rules import quality_rules
from tradewind.llm.similarity_join import near_duplicates
from tradewind.llm.text import outcome, read_documents, stored
from tradewind.llm.token_files import tokenized


def _row_key() -> Column:
    """Names a row by all that the stages judge, since ids can be missing or repeated."""
    return F.xxhash64("doc_id", "source", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key in place of the id."""
    return docs.withColumn("doc_id", _row_key())


def _packed(docs: DataFrame) -> DataFrame:
    """(key, document): whole rows as one value, so no helper column can clash with theirs."""
    return docs.select(_row_key().alias("key"), F.struct("*").alias("document"))


def _without(packed: DataFrame, rejected: Callable[[], DataFrame]) -> DataFrame:
    """The documents less the rejected keys; their list is stored, so Spark broadcasts it only when it is small."""
    keys = outcome(lambda: rejected().select(F.col("doc_id").alias("key")).distinct(), "rejected")
    return packed.join(keys, "key", "left_anti").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops short, repetitive and boilerplate documents.

    A null or empty text is too short and goes. A missing id or source changes nothing.
    """
    return _without(_packed(docs), lambda: quality_rules(_keyed(docs)).where(~F.col("kept")))


def _after_the_first(docs: DataFrame) -> DataFrame:
    """(key, repeated) of the documents (key, text, rank) that do not simply stay.

    Those with a near duplicate of lower rank go. The others listed are ``repeated``:
    several rows have their key.
    """
    # only keys and ranks are compared here, so the texts stay where they are
    ranks = stored(docs.groupBy("key").agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("n")), "ranks")
    classes = near_duplicates(docs.select(F.col("key").alias("doc_id"), "text")).where("class_size > 1")
    members = stored(classes.select(F.col("doc_id").alias("key"), "class_id").distinct(), "members")
    firsts = members.join(ranks, "key").groupBy("class_id").agg(F.min_by("key", "rank").alias("key"))
    later = stored(members.join(firsts.select("key"), "key", "left_anti").select("key"), "later")
    repeated = ranks.where("n > 1").join(later, "key", "left_anti").select("key")
    return later.withColumn("repeated", F.lit(False)).union(repeated.withColumn("repeated", F.lit(True)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates, and one row of repeated rows.

    The first is the one with the least id; those without an id come last. Texts
    without a word have no near duplicates; of those with equal ids and texts one stays.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", _row_key().alias("row")).alias("rank")
    listed = outcome(lambda: _after_the_first(docs.select(key, "text", rank)), "after-the-first")
    packed = docs.select(key, _row_key().alias("row"), F.struct("*").alias("document"))
    single = packed.join(listed, "key", "left_anti").select("document")
    repeated = packed.join(listed.where("repeated"), "key", "left_semi").groupBy("key").agg(
        F.min_by("document", "row").alias("document"))
    return single.union(repeated.select("document")).select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark. Null and empty texts hold none and stay."""
    items = read_documents(spark, folder, "benchmark")
    return _without(_packed(docs), lambda: decontaminate(_keyed(docs), items).where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that each source gets its share of the words.

    Documents without a source are a source of their own. Texts without a word add
    nothing to a share; the mix may take or leave them.
    """
    times = outcome(lambda: mix_sources(_keyed(docs)).where("times > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.max("times").alias("times")), "times")
    taken = _packed(docs).join(times, "key")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the corpus as token files and returns where each document lies in them.

    A null or empty text is its end mark alone.
    """
    return tokenized(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the stored documents and returns the last one's result."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
