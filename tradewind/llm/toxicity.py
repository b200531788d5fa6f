"""Toxicity scores by non-negative positive-unlabelled learning.

A text is seen as the words it holds and the beginnings of its words, which stand
for their inflected and compounded forms.

Only some toxic documents are confirmed as such, and the rest of the corpus is
unlabelled, not clean. A linear classifier over hashed words is therefore trained
with a risk estimate that uses the confirmed documents for the toxic part, and the
unlabelled ones minus the expected toxic share (the class prior) for the clean part.
The clean part cannot truly be negative; when the estimate is, the classifier has
started to fit the sample, and the step is reversed.

Training runs on a bounded sample: at most about ``MAX_POSITIVE`` confirmed and
``MAX_UNLABELLED`` other documents. Scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.shingles import CHUNK_BYTES, encoded_text, mixed, slices, word_hashes
from tradewind.llm.text import fold_of, read_documents, stored

MAX_POSITIVE = 5_000
MAX_UNLABELLED = 15_000
FEATURE_BITS = 22
# Lengths of the word beginnings that count as features, in bytes.
PREFIX_BYTES = (4, 5)
# Words considered by the classifier: those that tell the two samples apart best.
MAX_FEATURES = 256
# Least surplus of a word's share of toxic texts over its share of clean ones, in standard errors and as a ratio.
MIN_EVIDENCE = 4.0
MIN_RATIO = 5.0
STEPS = 1500
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4
# Strength of the step back from a negative risk.
REVERSAL = 0.1


def hashed_words(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, text index): every word of every text, whole and by its first bytes."""
    parts = [word_hashes(encoded, prefix=length) for length in (None, *PREFIX_BYTES)]
    owner = np.repeat(np.arange(len(encoded)), parts[0][1])
    with np.errstate(over="ignore"):
        features = [mixed(h + np.uint64(i)) >> np.uint64(64 - FEATURE_BITS) for i, (h, _) in enumerate(parts)]
    return np.concatenate(features).astype(np.int64), np.tile(owner, len(parts))


def text_features(encoded: list[bytes]) -> list[np.ndarray]:
    """The distinct features of each text."""
    features, owner = hashed_words(encoded)
    pairs = np.unique((owner << FEATURE_BITS) | features)
    ends = np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, len(encoded)))
    return np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), ends)


def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(feature, n_toxic, n_other): how many of a task's texts have each feature."""
    counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int32)
    for batch in batches:
        encoded = [encoded_text(t) for t in batch["text"]]
        for first, end in slices([len(e) for e in encoded], CHUNK_BYTES):
            for toxic, features in zip(batch["toxic"].iloc[first:end], text_features(encoded[first:end])):
                counts[0 if toxic == 1 else 1][features] += 1  # without repeats
    some = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": some, "n_toxic": counts[0][some], "n_other": counts[1][some]})


def find_features(batches: Iterator[pd.DataFrame], features: np.ndarray) -> Iterator[pd.DataFrame]:
    """(toxic, present): which of ``features`` each text has."""
    for batch in batches:
        encoded = [encoded_text(t) for t in batch["text"]]
        for first, end in slices([len(e) for e in encoded], CHUNK_BYTES):
            present = [np.isin(features, words, assume_unique=True).tobytes() for words in text_features(encoded[first:end])]
            yield pd.DataFrame({"toxic": batch["toxic"].iloc[first:end].to_numpy(), "present": present})


def telling_features(counts: pd.DataFrame, n_toxic: int, n_other: int, prior: float) -> np.ndarray:
    """The features that toxic texts have more often than clean ones, by the most standard errors.

    The clean share of a feature is its unlabelled share less the expected toxic part.
    """
    possible = counts["feature"].to_numpy()
    toxic, common = counts["n_toxic"].to_numpy() / n_toxic, counts["n_other"].to_numpy() / n_other
    clean = np.maximum(common - prior * toxic, 0) / (1 - prior)
    error = np.sqrt(common.clip(1 / n_other) * (1 / n_toxic + 1 / n_other))
    evidence = np.where(toxic > MIN_RATIO * clean, (toxic - clean) / error, 0)
    best = np.lexsort([possible, -evidence])[:MAX_FEATURES]
    return np.sort(possible[best[evidence[best] >= MIN_EVIDENCE]])


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights and bias that minimise the non-negative risk, with the logistic loss and Adam steps."""
    (p, p_share), (u, u_share) = (np.unique(x, axis=0, return_counts=True) for x in (positive, unlabelled))
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (p, u))
    p_share, u_share = p_share / len(positive), u_share / len(unlabelled)
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    decay = np.full_like(w, WEIGHT_DECAY)
    decay[-1] = 0
    for step in range(1, STEPS + 1):
        z_p, z_u = p @ w, u @ w
        at_p, at_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        # the loss of calling a text clean is log(1 + e^z), of calling it toxic log(1 + e^-z)
        clean_risk = u_share @ np.logaddexp(0, z_u) - prior * (p_share @ np.logaddexp(0, z_p))
        clean_slope = u.T @ (u_share * at_u) - prior * (p.T @ (p_share * at_p))
        toxic_slope = prior * (p.T @ (p_share * (at_p - 1)))
        slope = (clean_slope + toxic_slope if clean_risk >= 0 else -REVERSAL * clean_slope) + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(features, weights with the bias last), learnt from ``docs`` and the ``toxic`` labels of some."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_toxic, n_known = known.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if not n_toxic:
        return np.zeros(0, dtype=np.int64), np.array([-10.0])
    prior = min(max(n_toxic / n_known, 1e-4), 0.5)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # stored, so that Spark sees that they are few and need no shuffle of the texts
    confirmed = stored(known.where((F.col("toxic") == 1) & (draw < MAX_POSITIVE / n_toxic)), "confirmed-toxic")
    positive = docs.join(confirmed, "doc_id")
    unlabelled = docs.where(draw < MAX_UNLABELLED / max(docs.count(), 1)).withColumn("toxic", F.lit(0))
    sample = stored(positive.select("text", "toxic").unionByName(unlabelled.select("text", "toxic")), "toxicity-sample")
    n_toxic, n_other = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_other:
        return np.zeros(0, dtype=np.int64), np.array([-10.0])
    # words are counted where the texts are; only the counts of those in several toxic texts come here
    counts = sample.mapInPandas(count_features, "feature int, n_toxic int, n_other int").groupBy("feature").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other")).where("n_toxic >= 3").toPandas()
    features = telling_features(counts, n_toxic, n_other, prior)
    found = sample.mapInPandas(lambda batches: find_features(batches, features), "toxic int, present binary").toPandas()
    grid = np.frombuffer(b"".join(found["present"]), dtype=bool).reshape(len(found), len(features)).astype(np.float32)
    toxic = found["toxic"].to_numpy() == 1
    return features, fit_nnpu(grid[toxic], grid[~toxic], prior)


def score(batches: Iterator[pd.DataFrame], features: np.ndarray, weights: np.ndarray) -> Iterator[pd.DataFrame]:
    slots = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    slots[features] = np.arange(len(features))
    for batch in batches:
        encoded = [encoded_text(t) for t in batch["text"]]
        for first, end in slices([len(e) for e in encoded], CHUNK_BYTES):
            words, owner = hashed_words(encoded[first:end])
            slot = slots[words]
            found = slot >= 0
            grid = np.zeros((end - first, len(features) + 1), dtype=np.float32)
            grid[owner[found], slot[found]] = 1
            grid[:, -1] = 1
            toxic = 1 / (1 + np.exp(-(grid @ weights)))
            yield batch.iloc[first:end].drop(columns="text").assign(score=toxic, predicted=(toxic >= 0.5).astype(np.int32))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    Learns from the labels outside the held-out fold. Null, empty and wordless texts
    get the score of a text without any telling word. Without confirmed toxic
    documents every score is near 0. Repeated rows get equal results; an empty table
    gives none.
    """
    held_out = fold_of(F.col("doc_id"), folds) == held_out_fold
    features, weights = train(docs.select("doc_id", "text").where(~held_out), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        lambda batches: score(batches, features, weights), "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every stored document."""
    return score_toxicity(read_documents(spark, folder), read_documents(spark, folder, "labels"))
