"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of its character sequences up to ``ORDER`` long, trained
in a task of its own from a bounded sample of labelled documents. The models are
stored as sorted hash arrays, one row per sequence with a column per language. A
text goes to the language with the lowest cross-entropy per character. The softmax
temperature of the confidence and each language's highest plausible cross-entropy
come from sampled documents that the models have not seen; a text above that limit
is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.shingles import mixed, slices
from tradewind.llm.text import fold_of, read_documents

ORDER = 4
DISCOUNT = 0.75
# Characters that an unseen one is shared among.
ALPHABET = 5000
# Expected number of labelled documents per language to learn from, and to calibrate with.
TRAINING_DOCS = 1200
CALIBRATION_DOCS = 300
# Share of a language's own documents that its cross-entropy limit accepts.
ACCEPTED_SHARE = 0.995
UNDETERMINED = "und"
CHUNK_CHARS = 2 << 20


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """1 for every code point that is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def character_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(codes, text index) of the lower-case letters, with one blank before every word."""
    lowered = [" " + t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letters = letter_table()[codes]
    keep = letters | np.append(letters[1:], False)  # the character before a letter is a letter or the blank
    return np.where(letters, codes, 0x20)[keep].astype(np.uint64), owner[keep]


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each length 1 to ORDER, the hash of the sequence that ends at every position."""
    grams = []
    total = np.zeros(len(codes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        factor = np.uint64(1)
        for k in range(ORDER):
            total = total + np.concatenate([np.zeros(min(k, len(codes)), dtype=np.uint64), codes[:max(len(codes) - k, 0)]]) * factor
            factor *= np.uint64(0x9E3779B97F4A7C15)
            grams.append(mixed(total + np.uint64(k + 1)))
    return grams


def train_language(sample: pd.DataFrame) -> pd.DataFrame:
    """The model of one language: per length, each sequence with its log probability and back-off weight."""
    codes, _ = character_codes(sample["text"].tolist())
    grams = gram_hashes(codes)
    rows = []
    lower_keys, lower_p = np.zeros(0, dtype=np.uint64), None
    firsts = [np.unique(g[k:], return_index=True, return_counts=True) for k, g in enumerate(grams)]
    for k in range(ORDER):
        keys, at, count = firsts[k]
        at = at + k
        if k < ORDER - 1:  # shorter sequences count the different characters before them
            longer_at = firsts[k + 1][1] + k + 1
            count = np.bincount(np.searchsorted(keys, grams[k][longer_at]), minlength=len(keys))
            count = np.maximum(count, 1)
        context = grams[k - 1][at - 1] if k else np.zeros(len(keys), dtype=np.uint64)
        contexts, member = np.unique(context, return_inverse=True)
        total = np.bincount(member, weights=count)
        spared = DISCOUNT * np.bincount(member) / total
        below = lower_p[np.searchsorted(lower_keys, grams[k - 1][at])] if k else 1 / ALPHABET
        p = (count - DISCOUNT) / total[member] + spared[member] * below
        if k:  # the weight belongs to the shorter sequence, as a context
            weights = np.ones(len(lower_keys))
            weights[np.searchsorted(lower_keys, contexts)] = spared
            rows[-1]["backoff"] = np.log(weights).astype(np.float32)
        rows.append({
            "lang": sample["lang"].iloc[0], "length": k + 1, "keys": keys.view(np.int64),
            "context": context.view(np.int64), "suffix": (grams[k - 1][at] if k else context).view(np.int64),
            "log_p": np.log(p).astype(np.float32), "backoff": np.zeros(len(keys), dtype=np.float32),
            "unseen": float(np.log(spared[0] / ALPHABET)) if not k else 0.0})
        lower_keys, lower_p = keys, p
    return pd.DataFrame(rows)


class LanguageModels:
    """All languages side by side: per length a sorted key array and two (key, language) tables."""

    def __init__(self, models: pd.DataFrame):
        self.langs = sorted(models["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.langs)}
        self.tables = []
        self.unseen = np.zeros(len(self.langs), dtype=np.float32)
        for length, rows in models.groupby("length"):
            parts = {c: np.concatenate([np.asarray(a, dtype=np.int64).view(np.uint64) for a in rows[c]])
                     for c in ("keys", "context", "suffix")}
            keys, first = np.unique(parts["keys"], return_index=True)
            if length == 1:
                for row in rows.itertuples():
                    self.unseen[column[row.lang]] = row.unseen
                log_p = np.tile(self.unseen, (len(keys), 1))
            else:  # what the other languages give a sequence that only some know
                log_p = self.backed_off(length - 1, parts["context"][first], parts["suffix"][first])
            backoff = np.zeros_like(log_p)
            for row in rows.itertuples():
                at = np.searchsorted(keys, np.asarray(row.keys, dtype=np.int64).view(np.uint64))
                log_p[at, column[row.lang]] = row.log_p
                backoff[at, column[row.lang]] = row.backoff
            self.tables.append((keys, log_p, backoff))
        self.scale, self.limits = 1.0, np.full(len(self.langs), np.inf)

    def find(self, length: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.tables[length - 1][0]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return at, keys[at] == grams

    def backed_off(self, length: int, context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """Log probabilities from the sequences of ``length``, the ``context``'s weight included."""
        at, known = self.find(length, suffix)
        log_p = np.where(known[:, None], self.tables[length - 1][1][at], self.unseen)
        at, known = self.find(length, context)
        return log_p + np.where(known[:, None], self.tables[length - 1][2][at], np.float32(0))

    def log_p(self, grams: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
        """(position, language) log probabilities of the characters at positions ``at``."""
        place, known = self.find(length, grams[length - 1][at])
        result = self.tables[length - 1][1][place]
        missing = np.flatnonzero(~known)
        if len(missing):
            if length == 1:
                result[missing] = self.unseen
            else:
                _, _, backoff = self.tables[length - 2]
                context, found = self.find(length - 1, grams[length - 2][at[missing] - 1])
                result[missing] = self.log_p(grams, at[missing], length - 1) + np.where(
                    found[:, None], backoff[context], np.float32(0))
        return result

    def cross_entropy(self, texts: list[str]) -> np.ndarray:
        """(text, language) nats per character; NaN for a text without a letter.

        The first characters of a text are judged by the shorter sequences that lie in it,
        so a text's figures don't depend on the ones around it.
        """
        codes, owner = character_codes(texts)
        grams = gram_hashes(codes)
        n = np.bincount(owner, minlength=len(texts))
        total = np.zeros((len(texts), len(self.langs)))
        place = np.arange(len(codes)) - np.repeat(np.cumsum(n) - n, n)
        for length in range(1, ORDER + 1):
            scored = np.flatnonzero(place >= ORDER - 1 if length == ORDER else place == length - 1)
            for first in range(0, len(scored), 1 << 18):
                at = scored[first:first + (1 << 18)]
                # characters of one text are consecutive
                texts_here, start = np.unique(owner[at], return_index=True)
                total[texts_here] += np.add.reduceat(self.log_p(grams, at, length), start, axis=0, dtype=np.float64)
        with np.errstate(invalid="ignore"):
            return -total / np.where(n > 0, n, np.nan)[:, None]

    def confidence(self, entropy: np.ndarray, scale: float | None = None) -> np.ndarray:
        """Softmax share of the best language."""
        gap = entropy - entropy.min(axis=1, keepdims=True)
        return 1 / np.exp(-(scale or self.scale) * gap).sum(axis=1)

    def calibrate(self, entropy: np.ndarray, langs: np.ndarray) -> None:
        """Fits the confidence scale and each language's limit on documents not trained on."""
        right = np.array(self.langs)[entropy.argmin(axis=1)] == langs
        scales = np.geomspace(1, 200, 40)
        sure = np.clip([self.confidence(entropy, s) for s in scales], 1e-6, 1 - 1e-6)
        self.scale = float(scales[np.argmax(np.where(right, np.log(sure), np.log(1 - sure)).mean(axis=1))])
        for i, lang in enumerate(self.langs):
            own = entropy[langs == lang, i]
            if len(own):
                self.limits[i] = 1.05 * np.quantile(own, ACCEPTED_SHARE)


def sample_labelled(docs: DataFrame, learnable: Column) -> DataFrame:
    """(lang, text, calibrate) of about TRAINING_DOCS + CALIBRATION_DOCS lettered documents per language."""
    usable = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.lit(TRAINING_DOCS + CALIBRATION_DOCS) / F.col("_n")
    return usable.join(F.broadcast(counts), "lang").where(draw < wanted).select(  # one row per language
        "lang", "text", (F.pmod(F.hash("doc_id"), F.lit(5)) == 0).alias("calibrate"))


def entropies(batches: Iterator[pd.DataFrame], models: LanguageModels) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for first, end in slices([len(t) for t in texts], CHUNK_CHARS):
            yield pd.DataFrame({"lang": batch["lang"].iloc[first:end], "entropy": list(models.cross_entropy(texts[first:end]))})


def train_models(docs: DataFrame, learnable: Column) -> LanguageModels | None:
    """The calibrated models of every language in the learnable rows, or None without any."""
    sample = sample_labelled(docs, learnable).persist()
    rows = sample.where(~F.col("calibrate")).groupBy("lang").applyInPandas(
        train_language,
        "lang string, length int, keys array<long>, context array<long>, suffix array<long>,"
        " log_p array<float>, backoff array<float>, unseen double").toPandas()
    if not len(rows):
        return None
    models = LanguageModels(rows)
    unseen = sample.where("calibrate").select("lang", "text").mapInPandas(
        lambda batches: entropies(batches, models), "lang string, entropy array<double>").toPandas()
    sample.unpersist()
    if len(unseen):
        models.calibrate(np.stack(unseen["entropy"]), unseen["lang"].to_numpy())
    return models


def identify(batches: Iterator[pd.DataFrame], models: LanguageModels | None) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or "" for t in batch["text"]]
        for first, end in slices([len(t) for t in texts], CHUNK_CHARS):
            n = end - first
            lang, score, rejected = np.full(n, UNDETERMINED, dtype=object), np.zeros(n), np.ones(n, dtype=bool)
            bits = np.full(n, np.nan)
            if models:
                entropy = models.cross_entropy(texts[first:end])
                known = ~np.isnan(entropy[:, 0])
                best = entropy[known].argmin(axis=1)
                lang[known] = np.array(models.langs, dtype=object)[best]
                score[known] = models.confidence(entropy[known])
                bits[known] = entropy[known].min(axis=1) / np.log(2)
                rejected[known] = entropy[known].min(axis=1) > models.limits[best]
            yield batch.iloc[first:end].drop(columns="text").assign(
                lang_pred=lang, score=score, bits_per_char=bits, rejected=rejected)


def identify_languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, bits_per_char, rejected) of every document.

    Learns from the labelled documents outside the held-out fold. ``score`` is the
    confidence from 0 to 1. Texts that are null or have no letter are ``und`` with
    score 0. ``rejected`` marks texts that fit no language. If nothing can be learnt
    every text is ``und``. Repeated rows get equal results; an empty table gives none.
    """
    held_out = fold_of(F.col("doc_id"), folds) == held_out_fold
    models = docs.sparkSession.sparkContext.broadcast(train_models(docs.select("doc_id", "lang", "text"), ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        lambda batches: identify(batches, models.value),
        "doc_id long, held_out boolean, lang_pred string, score double, bits_per_char double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every stored document."""
    return identify_languages(read_documents(spark, folder))
