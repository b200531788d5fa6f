"""Embedding near-duplicates: vectors whose cosine is 0.95 or more.

1. Equal vectors form one class and go on as one vector.
2. Iterative quantisation learns rotations after which the signs of a vector's coordinates are
   a balanced binary code that keeps close vectors close.
3. Each code is cut into pieces, and each piece has a Hamming table of its own. Vectors that share
   a bucket of any table are compared by their whole codes. How wide the pieces are and how many
   rotations are needed follows from partners made at exactly the least cosine: the
   wanted share of them must meet in a bucket.
4. Groups of vectors connected by close codes are compared by their original vectors.

Buckets and groups are compared as matrices inside tasks. One with many vectors is cut into blocks,
and each pair of blocks is a task of its own, so no pairs are written out and none are lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.text import read_documents, stored

THRESHOLD = 0.95
# Share of the pairs at the threshold that must meet in a bucket.
TARGET_RECALL = 0.995
# Vectors that the rotations are learned on, at most.
SAMPLE_VECTORS = 5_000
QUANTISATION_STEPS = 30
CODE_BITS = 64
# Vectors that unrelated ones should leave in a bucket, about.
BUCKET_VECTORS = 512
# More rotations than this aren't worth their tables; wider buckets are used instead.
MAX_ROTATIONS = 24
# Vectors of one block of a large bucket or group, and rows of tasks that hold several small ones.
BLOCK_VECTORS = 2048
TASK_ROWS = 16_384
SLAB_ROWS = 512


class HammingTables(NamedTuple):
    """How vectors are coded: ``rotations`` of the centred unit vectors, cut into pieces of ``width`` bits."""

    centre: np.ndarray
    rotations: list[np.ndarray]
    width: int
    radius: int


def unit_vectors(column: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of length one, shorter ones with zeros at their end."""
    rows = np.zeros((len(column), size))
    for i, vector in enumerate(column):
        rows[i, :len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Principal axes turned so that coordinates lie near +1 or -1 (iterative quantisation)."""
    spread, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, np.argsort(-spread)[:CODE_BITS]]
    data = centred @ axes
    turn = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(QUANTISATION_STEPS):
        signs = np.where(data @ turn > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ data)
        turn = right.T @ left.T
    return axes @ turn


def pieces(bits: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The columns of each table; without a width one table holds everything."""
    for first in range(0, bits.shape[1] - width + 1, width) if width else [0]:
        yield bits[:, first:first + width]


def learn_tables(sample: np.ndarray, n_vectors: int, threshold: float, recall: float) -> HammingTables:
    """Tables in which ``recall`` of the partners at the threshold meet, for ``n_vectors`` in all."""
    rng = np.random.default_rng(11)
    centre = sample.mean(axis=0)
    away = rng.standard_normal(sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    partners = threshold * sample + np.sqrt(1 - threshold**2) * away
    rotations, changed = [], []
    width = max(0, int(np.ceil(np.log2(n_vectors / BUCKET_VECTORS))))
    while True:
        met = np.zeros(len(sample), dtype=bool)
        for k in range(MAX_ROTATIONS):
            if k == len(rotations):
                rotations.append(learn_rotation(sample - centre, rng))
                changed.append(((sample - centre) @ rotations[k] > 0) != ((partners - centre) @ rotations[k] > 0))
            for piece in pieces(changed[k], width):
                met |= ~piece.any(axis=1)
            if met.mean() >= recall:
                radius = int(np.quantile(changed[0].sum(axis=1), 1 - (1 - recall) / 5, method="higher"))
                return HammingTables(centre, rotations[:k + 1], width, radius)
        width -= 1  # at 0 every vector meets every other one


def packed(bits: np.ndarray) -> np.ndarray:
    """Each row of up to 64 bits as one number."""
    return bits @ (np.uint64(1) << np.arange(bits.shape[1], dtype=np.uint64))


def encode(batches: Iterator[pd.DataFrame], tables: HammingTables) -> Iterator[pd.DataFrame]:
    """(vector, code, buckets): the first code whole, and one bucket for each table."""
    for batch in batches:
        centred = unit_vectors(batch["embedding"], len(tables.centre)) - tables.centre
        codes = [centred @ rotation > 0 for rotation in tables.rotations]
        keys = [packed(piece) for bits in codes for piece in pieces(bits, tables.width)]
        numbers = np.arange(len(keys), dtype=np.uint64) << np.uint64(tables.width)
        yield pd.DataFrame({
            "vector": batch["vector"], "code": packed(codes[0]).view(np.int64),
            "buckets": list((np.column_stack(keys) + numbers).view(np.int64))})


def in_tiles(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Deals the rows of each ``key`` to tiles that one task can compare: (tile, side, task) are added.

    A key with up to ``BLOCK_VECTORS`` rows is one tile, and small tiles share a task. A larger
    one is cut into blocks with a tile for each two of them; ``side`` tells the blocks apart.
    """
    large = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > BLOCK_VECTORS), "large-groups")
    blocks = F.coalesce(F.ceil(F.col("_rows") / F.lit(BLOCK_VECTORS)), F.lit(1)).cast("int")
    dealt = rows.join(large, key, "left").withColumn("_blocks", blocks).withColumn("_mine", F.pmod(F.xxhash64("vector"), "_blocks").cast("int"))
    n_tasks = 1 + n_rows // TASK_ROWS
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile", F.xxhash64(key, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
        .withColumn("side", F.col("_mine") > F.col("_other"))
        .withColumn("task", F.when(F.col("_blocks") == 1, F.pmod("tile", F.lit(n_tasks))).otherwise(F.col("tile")))
        .drop("_rows", "_blocks", "_mine", "_other")
    )


def close_pairs(rows: np.ndarray, side: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Which rows are close to which; between two blocks only pairs across them count."""
    found = np.empty((len(rows), len(rows)), dtype=bool)
    for first in range(0, len(rows), SLAB_ROWS):
        found[first:first + SLAB_ROWS] = close(rows[first:first + SLAB_ROWS], rows)
    np.fill_diagonal(found, False)
    if side.any():
        found &= side[:, None] != side[None, :]
    return found


def least_connected(pairs: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The least name that each row is connected with through the pairs."""
    label = names.copy()
    some = np.flatnonzero(pairs.any(axis=1))
    near = pairs[np.ix_(some, some)]
    while len(some):
        known = label[some]
        best = np.concatenate([
            np.where(near[i:i + SLAB_ROWS], known, np.iinfo(np.int64).max).min(axis=1) for i in range(0, len(some), SLAB_ROWS)])
        if not (best < known).any():
            break
        label[some] = np.minimum(known, best)
    return label


def compare(task: pd.DataFrame, values: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """(vector, label, links) of the rows with a close one in their tile."""
    order = np.argsort(task["tile"].to_numpy(), kind="stable")
    tiles, vectors = task["tile"].to_numpy()[order], task["vector"].to_numpy()[order]
    side, copies, values = task["side"].to_numpy()[order], task["copies"].to_numpy()[order], values[order]
    edges = np.flatnonzero(np.diff(tiles)) + 1
    found = []
    for first, end in zip([0, *edges], [*edges, len(tiles)]):
        if end - first < 2:
            continue
        pairs = close_pairs(values[first:end], side[first:end], close)
        linked = pairs.any(axis=1)
        if linked.any():
            label = least_connected(pairs, vectors[first:end])
            found.append(np.column_stack([vectors[first:end], label, pairs @ copies[first:end]])[linked])
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64), columns=["vector", "label", "links"])


def close_groups(vectors: DataFrame, tables: HammingTables, n_vectors: int) -> DataFrame:
    """(vector, group) of the vectors connected by codes within the tables' radius."""
    coded = stored(vectors.select("vector", "embedding").mapInPandas(
        lambda batches: encode(batches, tables), "vector long, code long, buckets array<long>"), "codes")
    n_tables = sum(1 for r in tables.rotations for _ in pieces(r, tables.width))
    rows = coded.select("vector", "code", F.explode("buckets").alias("bucket"), F.lit(0).cast("long").alias("copies"))

    def by_code(task: pd.DataFrame) -> pd.DataFrame:
        return compare(task, task["code"].to_numpy().view(np.uint64),
                       lambda some, all_: np.bitwise_count(some[:, None] ^ all_[None, :]) <= tables.radius)

    edges = in_tiles(rows, "bucket", n_vectors * n_tables).groupBy("task").applyInPandas(by_code, "vector long, label long, links long")
    return connected_components(edges.select(F.col("vector").alias("a"), F.col("label").alias("b"))).select(
        F.col("node").alias("vector"), F.col("component").alias("group"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine with this one is ``threshold`` or more,
    ``component_id`` is the least id that such links connect it with, and ``kept`` marks
    the rows of that id. Every link given is exact; about ``recall`` of the links at the threshold,
    and more of the closer ones, are found.

    Vectors that are null, empty or zero, or hold null or non-finite entries, have no links. Shorter
    vectors count as ending in zeros. Repeated rows are linked to each other. Rows without an id
    are linked too, but never name a component. An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda c: c != 0), F.lit(False))
    # two hashes with different seeds name a vector
    rows = stored(vectors.select("vec_id", "embedding", usable.alias("usable")).select(
        "vec_id", "usable", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"),
        F.when(F.col("usable"), F.col("embedding")).alias("embedding")), "vectors")
    distinct = stored(
        rows.where("usable").groupBy("k1", "k2").agg(
            F.first("embedding").alias("embedding"), F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("vector", F.monotonically_increasing_id()), "distinct-vectors")
    n_vectors, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not n_vectors:
        alone = F.lit(0).cast("long")
        return rows.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy("k1", "k2").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    tables = learn_tables(unit_vectors(sample["embedding"], size), n_vectors, threshold, recall)
    groups = stored(close_groups(distinct, tables, n_vectors), "close-groups")

    def by_cosine(task: pd.DataFrame) -> pd.DataFrame:
        return compare(task, unit_vectors(task["embedding"], size), lambda some, all_: some @ all_.T >= threshold)

    members = groups.join(distinct.select("vector", "embedding", "copies"), "vector")
    links = stored(
        in_tiles(members, "group", groups.count()).groupBy("task").applyInPandas(by_cosine, "vector long, label long, links long"),
        "links")
    joined = connected_components(links.select(F.col("vector").alias("a"), F.col("label").alias("b"))).withColumnRenamed("node", "vector")
    counted = (
        distinct.select("vector", "k1", "k2", "least_id", "copies").join(joined, "vector", "left")
        .join(links.groupBy("vector").agg(F.sum("links").alias("links")), "vector", "left")
        .select("k1", "k2", "least_id", F.coalesce("component", "vector").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    least = counted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = stored(counted.join(least, "component").select("k1", "k2", "n_links", "component_id", F.lit(True).alias("usable")), "components")
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(known, ["k1", "k2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every stored embedding."""
    return near_duplicate_vectors(read_documents(spark, folder, "embeddings"))
