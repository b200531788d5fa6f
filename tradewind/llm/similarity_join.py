"""N-gram Jaccard join: documents whose five-word shingles overlap by 80% or more.

1. Texts with the same shingles form one class of copies and go on as one text.
2. MinHash signatures are cut into bands; texts that agree on a whole band meet in
   a bucket. Every bucket only links its members to its least one, so a bucket of
   any size adds one row per member. The linked texts form candidate groups.
3. Each candidate group is verified on the full shingle sets, every pair of it. A
   large group is cut into blocks, and each pair of blocks is a task of its own,
   which returns one row per text: how many documents it is linked to, and the
   least text that it is connected with.
4. The connected texts form the final classes.

No step writes out the pairs of a group, and no link between texts that met in a
candidate group is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.shingles import CHUNK_BYTES, encoded_text, mixed, shingle_hashes, slices
from tradewind.llm.text import read_documents, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Chance with which two texts at the threshold must meet in a bucket.
TARGET_RECALL = 0.995
BAND_ROWS = 6
# Texts of one block of a large candidate group.
BLOCK_TEXTS = 400


def band_count(threshold: float = THRESHOLD, rows: int = BAND_ROWS, recall: float = TARGET_RECALL) -> int:
    """Bands needed for ``recall``: a band of r rows agrees with probability threshold^r."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))


def signatures(encoded: list[bytes], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle fingerprint of each text, its band hashes); a wordless text has fingerprint 0."""
    shingles, n = shingle_hashes(encoded, SHINGLE_WORDS)
    prints = np.zeros(len(encoded), dtype=np.uint64)
    signed = np.zeros((len(encoded), bands), dtype=np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        first = (np.cumsum(n) - n)[some]
        seeds = np.random.default_rng(7).integers(1, 1 << 32, size=(bands * rows, 2), dtype=np.uint64)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        with np.errstate(over="ignore"):
            prints[some] = mixed(np.add.reduceat(mixed(shingles), first)) | np.uint64(1)
            for k, (factor, offset) in enumerate(seeds):
                least = np.minimum.reduceat(short * np.uint32(factor | np.uint64(1)) + np.uint32(offset), first)
                signed[some, k // rows] = mixed(signed[some, k // rows] * np.uint64(31) + least)
    return prints, signed


def sign(batches: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        encoded = [encoded_text(t) for t in batch["text"]]
        for first, end in slices([len(e) for e in encoded], CHUNK_BYTES):
            prints, signed = signatures(encoded[first:end], bands, rows)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[first:end].to_numpy(), "text_class": prints.view(np.int64),
                "bands": list(signed.view(np.int64))})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets, by products of 0/1 matrices a slab at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    slab = 4096
    for start in range(0, int(shared.sum()), slab):
        a, b = np.searchsorted(column, [start, start + slab])
        grid = np.zeros((len(sets), slab), dtype=np.float32)
        grid[owner[a:b], column[a:b] - start] = 1
        common += grid @ grid.T
    return common


def shingle_sets(texts: pd.Series) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    encoded, sets = [encoded_text(t) for t in texts], []
    for first, end in slices([len(e) for e in encoded], CHUNK_BYTES):
        shingles, n = shingle_hashes(encoded[first:end], SHINGLE_WORDS)
        sets += [np.unique(s) for s in np.split(shingles, np.cumsum(n)[:-1])]
    return sets


def verify_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the texts of one pair of blocks (or of one whole group)."""
    sets = shingle_sets(block["text"])
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    common = overlaps(sets)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    side = block["side"].to_numpy()
    if side.any():  # two different blocks: the pairs inside each are another task's
        linked &= side[:, None] != side[None, :]
    text_class = block["text_class"].to_numpy()
    label = text_class.copy()
    while True:
        best = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if not (best < label).any():
            break
        label = np.minimum(label, best)
    return pd.DataFrame({"text_class": text_class, "label": label, "links": linked @ block["copies"].to_numpy()})


def verify(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    return pd.concat([verify_block(block, threshold) for _, block in group.groupby("block", sort=False)])


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(text_class, group) of the texts that share a band with another; ``texts`` is (text_class, bands)."""
    banded = texts.select("text_class", F.posexplode("bands").alias("band", "bucket"))
    shared = stored(
        banded.groupBy("band", "bucket").agg(F.min("text_class").alias("least"), F.max("text_class").alias("most"))
        .where(F.col("least") != F.col("most")).drop("most"), "buckets")
    links = banded.join(shared, ["band", "bucket"]).where(F.col("text_class") != F.col("least"))
    # a text's buckets, at most one per band, are joined through the least of their least texts:
    # the members of a group then share a few links instead of having one per band each
    hub = F.min("least").over(Window.partitionBy("text_class"))
    hubs = links.select("text_class", "least", hub.alias("b"))
    edges = hubs.select(F.col("text_class").alias("a"), "b").union(hubs.select(F.col("least").alias("a"), "b")).distinct()
    return connected_components(edges).select(F.col("node").alias("text_class"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """(doc_id, class_id, n_links, class_size, keep) of every document.

    ``class_id`` is the least doc_id of the documents connected by links,
    ``n_links`` how many documents overlap with this one by ``threshold`` or more,
    and ``keep`` marks the rows of the least id. Null, empty and wordless texts are linked
    to nothing and each form a class of their own. A document without an id is
    linked to its exact copies only. Repeated rows are copies of each other.
    An empty table gives no rows.
    """
    bands = band_count(threshold, BAND_ROWS, recall)
    signed = stored(
        docs.select("doc_id", "text").mapInPandas(
            lambda batches: sign(batches, bands, BAND_ROWS), "doc_id long, text_class long, bands array<long>"),
        "signatures")
    worded = signed.where(F.col("text_class") != 0)
    texts = stored(worded.groupBy("text_class").agg(
        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "texts")
    groups = stored(candidate_groups(texts), "groups")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    members = stored(
        groups.join(sizes, "group").join(texts.drop("bands"), "text_class").where(F.col("least_id").isNotNull()),
        "members")
    n_bins = 1 + members.count() // BLOCK_TEXTS
    blocks = F.ceil(F.col("size") / F.lit(BLOCK_TEXTS)).cast("int")
    mine = F.pmod(F.xxhash64("text_class"), blocks).cast("int")
    paired = (
        members.withColumn("_blocks", blocks).withColumn("_mine", mine)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("block", F.xxhash64("group", F.least("_mine", "_other"), F.greatest("_mine", "_other")))
        .withColumn("side", F.col("_mine") > F.col("_other"))
        # small groups share a task; each pair of blocks of a large group has its own
        .withColumn("bin", F.when(F.col("_blocks") == 1, F.pmod("block", F.lit(n_bins))).otherwise(F.col("block")))
        .select(F.col("least_id").alias("doc_id"), "text_class", "copies", "block", "side", "bin")
    )
    verified = stored(
        # always merged by id, so that the plan is the same at every size
        # and repeated rows are dropped where they meet, before they reach a group
        docs.select("doc_id", "text").join(paired.hint("merge"), "doc_id").dropDuplicates(["doc_id", "text_class", "block"])
        .groupBy("bin").applyInPandas(lambda g: verify(g, threshold), "text_class long, label long, links long"),
        "links")
    joined = connected_components(verified.select(F.col("text_class").alias("a"), F.col("label").alias("b")))
    links = verified.groupBy("text_class").agg(F.sum("links").alias("links"))
    classed = (
        texts.select("text_class", "least_id", "copies")
        .join(joined.withColumnRenamed("node", "text_class"), "text_class", "left").join(links, "text_class", "left")
        .select("text_class", "least_id", "copies", F.coalesce("component", "text_class").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    classes = classed.groupBy("component").agg(
        F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"), F.min("text_class").alias("_first"))
    known = stored(classed.join(classes, "component").select("text_class", "class_id", "n_links", "class_size"), "classes")
    alone = F.col("class_id").isNull()
    return signed.select("doc_id", "text_class").join(known, "text_class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("keep"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every stored document."""
    return near_duplicates(read_documents(spark, folder))
