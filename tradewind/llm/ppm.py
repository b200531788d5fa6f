"""Language-model scoring by prediction by partial matching (PPM).

A text is read as lines of lower-cased words with one blank between them, and an
empty line ends it. Each byte is predicted from the longest context of up to
``ORDER`` bytes that training texts hold, across words. If it never followed that
context, an escape is paid and the next shorter one is asked, without the bytes that
the longer one has ruled out. A line that other training texts hold is the longest
context of all and predicts itself as a whole.

- Byte sequences, words and lines are counted over all training documents, and none
  is left out for being rare. One reading of the texts counts sequences and words.
- A byte's probability depends on the ``ORDER`` bytes before it alone, so it is worked
  out once per distinct sequence. Sequences whose contexts can share a node lie in
  one group, and the few nodes above them are known to every task.
- Common sequences and words are looked up in each task, and their number is bounded
  (at most ``COMMON`` of each can be that frequent). Rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.shingles import CHUNK_BYTES, encoded_text, mixed, slices, word_hashes
from tradewind.llm.text import fold_of, read_documents, stored

# Bytes of context. A sequence has one byte more, which must leave a bit of a 64-bit key free.
ORDER = 5
SEQUENCE_BITS = 8 * (ORDER + 1)
COMMON = 1 << 23
# Counts that a task holds before it passes them on, and rows that it passes on at once.
PENDING = 1 << 21
PASSED_ON = 1 << 16
GROUPS = 256
# Words and byte sequences are counted together as units. The highest bit marks a word's hash, and
# the next one is free in both, to mark held-out texts while they are counted.
WORD = np.uint64(1 << 63)
HELD_OUT = np.uint64(1 << 62)

# Every byte but the blanks and line ends of prepared lines belongs to a word.
TOKEN_BYTES = np.arange(1, 257, dtype=np.uint64)
TOKEN_BYTES[[0x20, 0x0A]] = 0


def lines_of(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """(lines, index of each one's text): lower-cased words with one blank between them.

    Lines without a word are left out, and an empty line ends every text.
    """
    lines, sizes = [], []
    for text in texts:
        found = [b" ".join(words) for line in encoded_text(text).lower().split(b"\n") if (words := line.split())]
        lines += [*found, b""]
        sizes.append(len(found) + 1)
    return lines, np.repeat(np.arange(len(sizes)), sizes)


def sequences(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(every byte with the ORDER bytes before it, number of bytes of each line).

    The byte itself is lowest in its key. A line ends with a line end and starts after several.
    """
    pad = b"\n" * ORDER
    data = b"\n" * (7 - ORDER) + b"".join([pad + line + b"\n" for line in lines])
    # the eight bytes that end at every byte, read as one number
    windows = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)
    sizes = np.array([len(line) + 1 for line in lines])
    padding = (np.cumsum(sizes + ORDER) - sizes - ORDER)[1:, None] - np.arange(1, ORDER + 1)
    return np.delete(windows, padding.ravel()) & np.uint64((1 << SEQUENCE_BITS) - 1), sizes


def word_units(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(2)) | WORD


def added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct keys, sum of each one's ``n``)."""
    found, member = np.unique(keys, return_inverse=True)
    return found, np.bincount(member, weights=n, minlength=len(found))


def count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(unit, c, uses): how often training texts, and all texts, hold each word and byte sequence."""
    pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merge() -> int:
        units, c, uses = map(np.concatenate, zip(*pending))
        pending.clear()
        order = np.argsort(units)
        units = units[order]
        first = np.flatnonzero(np.append(True, units[1:] != units[:-1]))
        pending.append((units[first], np.add.reduceat(c[order], first), np.add.reduceat(uses[order], first)))
        return len(first)

    def passed_on() -> Iterator[pd.DataFrame]:
        units, c, uses = pending.pop()
        for at in range(0, len(units), PASSED_ON):
            part = slice(at, at + PASSED_ON)
            yield pd.DataFrame({"unit": units[part].view(np.int64), "c": c[part], "uses": uses[part]})

    for batch in batches:
        lines, owner = lines_of(batch["text"].tolist())
        mark = np.where(batch["held_out"].to_numpy(dtype=bool), HELD_OUT, np.uint64(0))[owner]
        for first, end in slices([len(line) + 1 for line in lines], CHUNK_BYTES):
            keys, sizes = sequences(lines[first:end])
            hashes, n = word_hashes(lines[first:end], TOKEN_BYTES)
            keys |= np.repeat(mark[first:end], sizes)
            words = word_units(hashes) | np.repeat(mark[first:end], n)
            marked, uses = np.unique(np.concatenate([keys, words]), return_counts=True)
            pending.append((marked & ~HELD_OUT, np.where(marked & HELD_OUT, 0, uses), uses))
            # units that keep coming back stay here, so that a task passes each on once
            if sum(len(units) for units, _, _ in pending) >= PENDING and merge() > PENDING // 2:
                yield from passed_on()
    if pending:
        merge()
        yield from passed_on()


class ByteTrie:
    """The nodes of every length as sorted arrays, with what a context's escape needs.

    Built from the trained sequences of some groups. A node of up to two bytes can
    have sequences in any group, so ``top`` gives the two-byte nodes of the whole corpus.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, np.ndarray]):
        self.levels = [added_up(top[0] & np.uint64(0xFF), top[1]), top]
        for length in range(3, ORDER + 2):
            self.levels.append(added_up(keys & np.uint64((1 << 8 * length) - 1), n))
        # per context length: sorted contexts and, of each, how often it was followed (seen), by how many
        # different bytes (kinds), and how often those follow the next shorter context (ruled_out)
        self.followed = []
        for k, (nodes, times) in enumerate(self.levels):
            parents, member = np.unique(nodes >> np.uint64(8), return_inverse=True)
            ruled_out = np.zeros(len(parents))
            if k:
                shorter, shorter_times = self.levels[k - 1]
                suffix = np.searchsorted(shorter, nodes & np.uint64((1 << 8 * k) - 1))
                ruled_out = np.bincount(member, weights=shorter_times[suffix], minlength=len(parents))
            seen = np.bincount(member, weights=times, minlength=len(parents))
            self.followed.append((parents, seen, np.bincount(member, minlength=len(parents)), ruled_out))

    @staticmethod
    def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log10_p(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of every key's last byte after the bytes before it."""
        result = np.zeros(len(keys))
        ruled_out = np.zeros(len(keys))
        unsolved = np.arange(len(keys))
        for k in range(ORDER, -1, -1):
            key = keys[unsolved] & np.uint64((1 << 8 * (k + 1)) - 1)
            parents, seen, kinds, next_out = self.followed[k]
            context, known = self.find(parents, key >> np.uint64(8))
            node, hit = self.find(self.levels[k][0], key)
            at, context = unsolved[known], context[known]
            part = kinds[context].astype(np.float64)
            part[hit[known]] = self.levels[k][1][node[hit]]
            result[at] += np.log10(part / (seen[context] + kinds[context] - ruled_out[at]))
            ruled_out[at] = next_out[context]
            unsolved = unsolved[~hit]
        result[unsolved] -= np.log10(max(256 - len(self.levels[0][0]), 1))
        return result


def score_sequences(group: pd.DataFrame, top: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    """(unit, uses, value): the log10 probability of every sequence of a group."""
    keys, c = group["unit"].to_numpy().view(np.uint64), group["c"].to_numpy().astype(np.float64)
    trie = ByteTrie(keys[c > 0], c[c > 0], top)
    return pd.DataFrame({"unit": group["unit"], "uses": group["uses"], "value": trie.log10_p(keys)})


def sequence_scores(counts: DataFrame) -> DataFrame:
    """(unit, uses, value) of every counted byte sequence, those of held-out texts alone included."""
    nodes = counts.where("c > 0").groupBy(F.col("unit").bitwiseAND(0xFFFF).alias("node")).agg(
        F.sum("c").alias("c")).orderBy("node").toPandas()
    top = nodes["node"].to_numpy().astype(np.uint64), nodes["c"].to_numpy().astype(np.float64)
    nearest = F.shiftright("unit", 8).bitwiseAND(0xFFFF)
    return counts.groupBy(F.pmod(F.xxhash64(nearest), F.lit(GROUPS))).applyInPandas(
        lambda group: score_sequences(group, top), "unit long, uses long, value double")


class SlotTable:
    """Values by 64-bit key. A key whose slot is taken by a later one lies in the next, smaller table.

    Keys given last are found fastest, so the most used ones belong at the end.
    """

    EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            shift = np.uint64(63 - len(keys).bit_length())
            slot = self.slots(keys, shift)
            table = np.full(1 << (64 - int(shift)), self.EMPTY)
            found = np.zeros(len(table))
            table[slot], found[slot] = keys, values
            self.tables.append((shift, table, found))
            left = table[slot] != keys
            keys, values = keys[left], values[left]

    @staticmethod
    def slots(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (keys * np.uint64(0x9E3779B97F4A7C15)) >> shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key; NaN where there is none."""
        result = np.full(len(keys), np.nan)
        left, wanted = None, keys
        for shift, table, values in self.tables:
            slot = self.slots(wanted, shift).view(np.int64)
            hit = table.take(slot) == wanted
            at, missed = np.flatnonzero(hit), np.flatnonzero(~hit)
            result[at if left is None else left[at]] = values.take(slot[at])
            left, wanted = missed if left is None else left[missed], wanted[missed]
        return result


def score_lines(batches: Iterator[pd.DataFrame], common: SlotTable) -> Iterator[pd.DataFrame]:
    """Per line: its hash, the sums over its common words and sequences, and its other units."""
    for batch in batches:
        lines, owner = lines_of(batch["text"].tolist())
        for first, end in slices([len(line) + 1 for line in lines], CHUNK_BYTES):
            hashes, n = word_hashes(lines[first:end], TOKEN_BYTES)
            ends = np.cumsum(n)
            place = np.arange(len(hashes)) - np.repeat(ends - n, n)
            with np.errstate(over="ignore"):
                sums = np.append(np.uint64(0), np.cumsum(mixed(hashes + mixed(place.astype(np.uint64)))))
                line_hash = sums[ends] - sums[ends - n]
            keys, sizes = sequences(lines[first:end])

            def looked_up(units: np.ndarray, counts: np.ndarray):
                """Sums per line, how many values are above 0, and the units not found with their lines."""
                found, line = common.find(units), np.repeat(np.arange(len(counts)), counts)
                rare = np.flatnonzero(np.isnan(found))
                found[rare] = 0
                total = np.bincount(line, weights=found, minlength=len(counts))
                return total, np.bincount(line[found > 0], minlength=len(counts)), units[rare], line[rare]

            log_counts, n_known, rare_words, word_line = looked_up(word_units(hashes), n)
            spelt, _, rare_sequences, sequence_line = looked_up(keys, sizes)
            rare, line = np.concatenate([rare_words, rare_sequences]), np.concatenate([word_line, sequence_line])
            cuts = np.cumsum(np.bincount(line, minlength=len(n)))[:-1]
            yield pd.DataFrame({
                **{c: batch[c].to_numpy()[owner[first:end]] for c in ("doc_id", "held_out", "row")},
                "line": np.arange(first, end), "line_hash": line_hash.view(np.int64), "n_words": n, "n_known": n_known,
                "log_counts": log_counts, "spelt": spelt,
                "rare": np.split(rare[np.argsort(line, kind="stable")].view(np.int64), cuts)})


def escape_discount(once: int, twice: int) -> float:
    """What a seen unit gives up for unseen ones, from how many were seen once and twice."""
    return once / (once + 2 * twice) if once else 0.5


def unit_totals(counts: DataFrame) -> Row:
    """Training total ``n``, distinct ``kinds``, and how many were seen ``once`` and ``twice``."""
    c = F.col("c")
    return counts.agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("n"), F.count_if(c > 0).alias("kinds"), F.count_if(c == 1).alias("once"),
        F.count_if(c == 2).alias("twice")).first()


def common_and_rare(*kinds: DataFrame) -> tuple[SlotTable, DataFrame]:
    """Splits tables of (unit, uses, value) into one of each table's frequent units and the rows of all others."""
    common, rare = [], []
    for units in kinds:
        total = units.agg(F.sum("uses")).first()[0] or 0
        is_common = F.col("uses") * COMMON >= total
        common.append(units.where(is_common).toPandas())
        rare.append(units.where(~is_common).select("unit", "value"))
    table = pd.concat(common).sort_values("uses")
    return SlotTable(table["unit"].to_numpy().view(np.uint64), table["value"].to_numpy()), reduce(DataFrame.union, rare)


def line_scores(lines: DataFrame) -> DataFrame:
    """Each text's sums over its lines.

    A line seen in other training documents is predicted as a whole; a training
    document's own line does not count for itself.
    """
    counts = stored(lines.groupBy("line_hash").agg(
        F.count_if(~F.col("held_out")).alias("c"), F.count(F.lit(1)).alias("uses")), "line-counts")
    totals = unit_totals(counts)
    spared = escape_discount(totals.once, totals.twice)
    repeated = stored(counts.where((F.col("uses") > 1) & (F.col("c") > 0)).select("line_hash", "c"), "repeated-lines")
    others = F.coalesce("c", F.lit(0)) - F.when(F.col("held_out"), 0).otherwise(1)
    seen = F.greatest(others - F.lit(spared), F.lit(0.0)) / F.lit(float(max(totals.n, 1)))
    escape = float(spared * totals.kinds / totals.n) if totals.n else 1.0
    score = F.when(seen > 0, F.log10(seen + escape * F.pow(F.lit(10.0), "spelt"))).otherwise(
        F.col("spelt") + float(np.log10(escape)))
    return lines.join(repeated, "line_hash", "left").groupBy("row", "doc_id", "held_out").agg(
        F.sum(score).alias("score"), F.sum("n_words").alias("n_words"), F.sum("n_known").alias("n_known"),
        F.sum("log_counts").alias("log_counts"))


def rare_sums(lines: DataFrame, rare: DataFrame) -> DataFrame:
    """(row, line, more_known, more_counts, more_spelt): what each line's rare units add to its sums."""
    is_word, value = F.col("unit") < 0, F.col("value")
    return lines.select("row", "line", F.explode("rare").alias("unit")).join(rare, "unit").groupBy("row", "line").agg(
        F.count_if(is_word & (value > 0)).alias("more_known"), F.sum(F.when(is_word, value).otherwise(0)).alias("more_counts"),
        F.sum(F.when(is_word, 0).otherwise(value)).alias("more_spelt"))


def score_documents(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """One row per document: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the model's log10 probability of the text and ``base_score`` that of
    single words with add-one smoothing. Both learn from the documents outside the
    held-out fold. A null, empty or wordless text is its end mark alone. Repeated
    rows are scored alike and count each time. If nothing can be learnt, all bytes
    are equally likely. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", (fold_of(F.col("doc_id"), folds) == held_out_fold).alias("held_out"))
    counts = stored(
        docs.select("text", "held_out").mapInPandas(count_units, "unit long, c long, uses long")
        .groupBy("unit").agg(F.sum("c").alias("c"), F.sum("uses").alias("uses")),
        "unit-counts")
    words = counts.where("unit < 0")
    totals = unit_totals(words)
    # the end of a text is a token too, and every training text has one
    end_count = docs.where(~F.col("held_out")).count()
    n, kinds = totals.n + end_count, totals.kinds + int(end_count > 0)
    table, rare = common_and_rare(
        words.select("unit", "uses", F.log10(F.col("c") + 1).alias("value")),
        stored(sequence_scores(counts.where("unit >= 0")), "sequence-scores"))
    common = spark.sparkContext.broadcast(table)
    # ids travel as text, since pandas holds whole numbers with gaps as doubles
    lines = stored(
        docs.withColumns({"row": F.monotonically_increasing_id(), "doc_id": F.col("doc_id").cast("string")}).mapInPandas(
            lambda b: score_lines(b, common.value),
            "doc_id string, held_out boolean, row long, line long, line_hash long, n_words long, n_known long,"
            " log_counts double, spelt double, rare array<long>"),
        "line-words")
    zero = F.lit(0.0)
    full = stored(
        lines.join(rare_sums(lines, rare), ["row", "line"], "left").select(
            "doc_id", "held_out", "row", "line_hash", "n_words",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (F.col("log_counts") + F.coalesce("more_counts", zero)).alias("log_counts"),
            (F.col("spelt") + F.coalesce("more_spelt", zero)).alias("spelt")),
        "scored-lines")
    tokens = F.col("n_words") + 1
    return line_scores(full).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "held_out", tokens.alias("n_tokens"),
        (F.col("n_known") + int(end_count > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(end_count + 1))
         - tokens * float(np.log10(n + kinds + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every stored document."""
    return score_documents(read_documents(spark, folder))
