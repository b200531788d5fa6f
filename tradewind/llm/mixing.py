"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words. Each of its documents is then taken
``target / size`` times: the whole part is certain, the fraction is an inclusion
probability. The cube method turns those fractions into 0 or 1 while keeping two
totals of the source, its words and its documents, where they were. Each step
moves three documents along the direction that changes neither total (the null
space of the two constraints) until one of them reaches 0 or 1.

The walk runs in blocks of a bounded number of documents. The longest few of a
block stay out of it, and at most two others end undecided; these are gathered
into the blocks of a next, a hundred times smaller walk. The few that a source has
left at last are rounded by trying every choice and keeping the one whose words
come closest to their total. A hot source is spread over as many tasks as it has
blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.text import read_documents, stored, word_count

# Most times that a document may be repeated in the mix.
MAX_REPEATS = 3
# Documents of one walk: bounds the memory and time of a task's group.
BLOCK_DOCS = 2000
# Longest documents of a block that are left for the final rounding.
LANDING_DOCS = 12
# Relative source weights, dealt to the sources in code point order.
WEIGHT_CYCLE = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, n_docs, target) from one (source, size) row per document.

    The targets share the sum of all sizes by weight. A target stops at
    ``max_repeats`` times its source's size and the excess is shared by weight
    among the others. With the sources in order of ``size / weight``, the full
    ones are a prefix, so running sums over the one-row-per-source table give the
    final share without repeated passes.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shared = weighted.select(
        "*",
        # words per unit of weight if exactly the sources before this one are full: the
        # rate rises while a source must still be filled and falls afterwards
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
         / F.sum("weight").over(onward)).alias("_rate"),
    )
    rate = F.max("_rate").over(everything)
    return shared.select(
        "source", "source_size", "n_docs",
        F.least(F.col("limit"), rate * F.col("weight")).alias("target"),
    )


def balance(group: pd.DataFrame) -> pd.DataFrame:
    """One walk over a block; ``p`` becomes 0 or 1 for all but the longest documents and at most two others."""
    group = group.sort_values(["size", "u", "doc_id"], kind="stable")
    n_walked = max(0, len(group) - LANDING_DOCS)
    group = pd.concat([group[:n_walked].sort_values(["u", "doc_id"], kind="stable"), group[n_walked:]])
    size = group["size"].to_numpy(dtype="float64").tolist()
    p = group["p"].to_numpy(dtype="float64").tolist()
    eps = 1e-9
    held: list[int] = []
    for i in range(n_walked):
        if eps < p[i] < 1 - eps:
            held.append(i)
        while len(held) == 3:
            a, b, c = held
            # direction that keeps both the words and the number of documents
            move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(move):
                move = (1.0, -1.0, 0.0)
            up = min((1 - p[k]) / m if m > 0 else p[k] / -m for k, m in zip(held, move) if m)
            down = min(p[k] / m if m > 0 else (1 - p[k]) / -m for k, m in zip(held, move) if m)
            # either way with odds that keep the expected value; the block's own hash decides
            step = up if group["u"].iat[i] * (up + down) < down else -down
            for k, m in zip(held, move):
                p[k] = min(1.0, max(0.0, p[k] + step * m))
            held = [k for k in held if eps < p[k] < 1 - eps]
    group["p"] = [round(v) if v < eps or v > 1 - eps else v for v in p]
    return group


def land(group: pd.DataFrame) -> pd.DataFrame:
    """A last walk, then the best of all roundings of the few documents that it leaves."""
    group = balance(group)
    p, size = group["p"].to_numpy().copy(), group["size"].to_numpy(dtype="float64")
    left = np.flatnonzero((p > 0) & (p < 1))
    picks = (np.arange(2 ** len(left))[:, None] >> np.arange(len(left))) & 1
    words_off = np.abs((picks - p[left]) @ size[left])
    docs_off = np.abs((picks - p[left]).sum(axis=1))
    # words decide; a document more or less counts as one word
    p[left] = picks[np.argmin(words_off + docs_off)]
    group["p"] = p
    return group


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                max_repeats: int = MAX_REPEATS, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """(doc_id, source, size, source_size, target, times, taken) of every document.

    ``times`` is how often the mix repeats the document and ``taken`` the words it
    so contributes. A null or wordless text has size 0 and is taken 0 times; a
    null source is a source of its own. Repeated rows are documents of their own.
    The draw hashes the document id, so reruns agree. An empty table gives an
    empty mix.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, max_repeats)
    placed = sizes.join(
        F.broadcast(targets.withColumnRenamed("source", "_source")),  # one row per source
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = placed.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "p", F.greatest(F.lit(0.0), ratio - F.col("whole")))
    fields = ["doc_id", "source", "size", "source_size", "target", "n_docs", "whole", "p", "u"]
    current = placed.withColumn(
        "u", (F.xxhash64("doc_id", "size").bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)))
    ).select(*fields)
    schema = current.schema
    n_largest = targets.agg(F.max("n_docs")).first()[0] or 0
    decided = []
    level = 0
    while n_largest > block_docs:
        blocks = F.ceil(F.col("n_docs") / F.lit(block_docs))
        walked = stored(
            current.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(level)), blocks))
            .groupBy("source", "_block").applyInPandas(lambda g: balance(g.drop(columns="_block")), schema),
            "mix-walk",
        )
        decided.append(walked.where(F.col("p").isin(0.0, 1.0)))
        current = walked.where(~F.col("p").isin(0.0, 1.0)).withColumn("n_docs", (LANDING_DOCS + 2) * blocks)
        n_largest = (LANDING_DOCS + 2) * -(-n_largest // block_docs)
        level += 1
    result = current.groupBy("source").applyInPandas(land, schema)
    for part in decided:
        result = result.unionByName(part)
    times = (F.col("whole") + F.col("p")).cast("long")
    return result.select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"),
        (times * F.col("size")).alias("taken"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every stored document the mix takes."""
    return mix_sources(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")
