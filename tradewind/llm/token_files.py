"""Token-id files compressed by pair grammars (Re-Pair), readable from any document.

Documents are range-partitioned and sorted by id, encoded, and written in blocks of
about a million ids. In each block the most frequent neighbouring pairs of ids are
replaced by new symbols, then pairs of those, round after round, for as long as it
pays. A block stores its remaining symbols, the rules (each new symbol's pair) and
the length every rule expands to, so a reader finds the symbol at any position by
running sums and expands only what it needs.

The table is plain Parquet with one row per block:

- ``part``, ``block``: the file order, which is the order of document ids
- ``doc_ids``, ``lengths``: the block's documents and their numbers of ids
- ``symbols``: the compressed ids, packed; symbols from ``FIRST_RULE`` on are rules
- ``left``, ``right``, ``expansion``: the pair and the expanded length of each rule
"""

from __future__ import annotations

import os
import zlib
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.text import read_documents, stored
from tradewind.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 20
# Rules have symbols above every id of the vocabulary.
FIRST_RULE = 1 << 17
ROUNDS = 6
RULES_PER_ROUND = 512
# A pair must occur this often to be worth a rule.
MIN_PAIR_COUNT = 32
# Put into texts where they are cut.
CUT = "\0"
# A mark right after a letter or digit starts a piece of its own.
CLOSING_MARK = r"([\pL\pN])([.,;:!?])"
# Of several line ends before a letter the last is a piece of its own.
LINE_START = r"([\r\n]*)([\r\n])(\pL)"
# White space within a line other than a space, in any script.
BLANK = r"[\t\v\f\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# The text around such a form must be encoded whole: longer white space, or a special token.
UNEVEN_FORM = rf"^ ?{BLANK}|^ [\r\n]|(?: |{BLANK})$|<\|"
# Letters are never split before merging, with or without a space before them.
WORD = r"^ ?\pL+$"
# Number of the forms that are not looked up; it stands for no ids.
UNEVEN = 0
# Distinct word forms remembered by a task before it starts over.
CACHE_FORMS = 1_000_000
TEXTS_AT_ONCE = 2000
# New forms encoded as one text.
FORMS_AT_ONCE = 200
# How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
_UNPRINTABLE = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
BYTE_MARKS = "".join(chr(256 + _UNPRINTABLE.index(b)) if b in _UNPRINTABLE else chr(b) for b in range(256))
BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<long>, lengths array<int>, symbols binary,"
    " left array<int>, right array<int>, expansion array<int>"
)
ARROW_SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
     ("lengths", pa.list_(pa.int32())), ("symbols", pa.binary())]
    + [(name, pa.list_(pa.int32())) for name in ("left", "right", "expansion")])


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs: starts[0], starts[0]+1, ..., starts[1], ..."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def strings(forms: pa.Array) -> list[str]:
    return forms.to_numpy(zero_copy_only=False).tolist()


def joined(forms: list[str], mark: str = "") -> list[str]:
    """The forms one after the other, as texts of ``FORMS_AT_ONCE``."""
    return [mark.join(forms[i:i + FORMS_AT_ONCE]) for i in range(0, len(forms), FORMS_AT_ONCE)]


def spelling(words: str) -> str:
    """Words as the vocabulary writes their bytes, with a plain space where they are cut."""
    return charmap_decode(words.encode("utf-8"), "strict", BYTE_MARKS)[0].replace(BYTE_MARKS[0], " ")


class Encoder:
    """Encodes texts with a byte-level vocabulary, each distinct word form only once.

    The vocabulary never joins ids across a space that starts a word, either side of
    line ends, or the start of marks that close a word. A text is cut there and the ids
    of known forms are looked up. New forms are encoded many at a time as one text; the
    number of bytes behind each id tells them apart.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # for words of letters a cut at each plain space will do
        self.speller = Tokenizer(self.tokenizer.model)
        self.speller.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        self.forms: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.lengths = np.zeros(1, dtype=np.int64)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def learn(self, forms: pa.Array) -> None:
        """Adds new forms."""
        uneven = pc.match_substring_regex(forms, UNEVEN_FORM)
        self.forms.update(dict.fromkeys(strings(forms.filter(uneven)), UNEVEN))
        forms = forms.filter(pc.invert(uneven))
        is_word = pc.match_substring_regex(forms, WORD)
        # a space starts a piece whatever comes before it
        is_apart = pc.and_not(pc.starts_with(forms, " "), is_word)
        groups = [forms.filter(m) for m in (is_word, is_apart, pc.invert(pc.or_(is_word, is_apart)))]
        words, apart, single = map(strings, groups)
        encoded = self.speller.encode_batch_fast(list(map(spelling, joined(words, CUT))), add_special_tokens=False)
        encoded += self.tokenizer.encode_batch_fast(joined(apart) + single, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype=np.int32)
        sizes = np.concatenate([pc.binary_length(group).to_numpy() for group in groups])
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(sizes), side="right")
        starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        self.forms.update(zip(chain(words, apart, single), range(len(self.starts), len(self.starts) + len(ends))))
        self.starts = np.concatenate([self.starts, len(self.ids) + starts])
        self.lengths = np.concatenate([self.lengths, ends - starts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without an end id; null counts as empty."""
        if len(self.forms) > CACHE_FORMS:
            self.forget()
        texts = texts.cast(pa.large_string()).fill_null("")
        # a text that holds the cutting mark itself counts as uneven
        cut = pc.replace_substring(pc.if_else(pc.match_substring(texts, CUT), " ", texts), " ", CUT + " ")
        cut = pc.replace_substring_regex(cut, LINE_START, CUT.join(["", r"\1", r"\2", r"\3"]))
        cut = pc.split_pattern(pc.replace_substring_regex(cut, CLOSING_MARK, r"\1" + CUT + r"\2"), CUT)
        forms = cut.flatten().dictionary_encode()
        distinct = strings(forms.dictionary)
        known = np.fromiter(map(self.forms.__contains__, distinct), dtype=bool, count=len(distinct))
        self.learn(forms.dictionary.filter(pa.array(~known)))
        numbers = np.fromiter(map(self.forms.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        numbers = numbers[forms.indices.to_numpy()]
        lengths = self.lengths[numbers]
        ids = self.ids[gather(self.starts[numbers], lengths)]
        firsts = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        found = np.split(ids, np.cumsum(np.add.reduceat(lengths, firsts))[:-1])
        for i in np.flatnonzero(np.logical_or.reduceat(numbers == UNEVEN, firsts)).tolist():
            found[i] = self.whole(texts[i].as_py())
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, left, right, expansion) of a block's ids."""
    symbols = ids.astype(np.int32)
    rules, expansion = [], []
    buckets = 1 << 18
    for _ in range(ROUNDS):
        if len(symbols) < 2 * MIN_PAIR_COUNT:
            break
        # products may overflow, since only their low bits count
        slots = ((symbols[:-1] * np.int32(1000003) + symbols[1:]) & np.int32(buckets - 1)).astype(np.int64)
        heavy = np.bincount(slots, minlength=buckets)
        fullest = np.sort(np.argpartition(heavy, -RULES_PER_ROUND)[-RULES_PER_ROUND:])
        full = np.zeros(buckets, dtype=bool)
        full[fullest] = True
        places = np.flatnonzero(full[slots])
        bucket = (np.cumsum(full) - 1)[slots[places]]
        pairs = (symbols[places].astype(np.int64) << 32) | symbols[places + 1]
        # each of the fullest buckets stands for one pair, the first that fell into it, counted exactly
        chosen = np.zeros(len(fullest), dtype=np.int64)
        chosen[bucket[::-1]] = pairs[::-1]
        same = chosen[bucket] == pairs
        places, bucket = places[same], bucket[same]
        frequent = np.bincount(bucket, minlength=len(fullest)) >= MIN_PAIR_COUNT
        if not frequent.any():
            break
        chosen, renumbered = chosen[frequent], np.cumsum(frequent) - 1
        places, rule = places[frequent[bucket]], renumbered[bucket[frequent[bucket]]]
        # of overlapping pairs every second one is replaced
        run = np.concatenate([[0], np.flatnonzero(np.diff(places) > 1) + 1])
        offset = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
        places, rule = places[offset % 2 == 0], rule[offset % 2 == 0]
        lengths = np.concatenate(expansion) if expansion else np.zeros(0, dtype=np.int64)
        sides = np.stack([chosen >> 32, chosen & 0xFFFFFFFF])
        expanded = np.ones(sides.shape, dtype=np.int64)
        nested = sides >= FIRST_RULE
        expanded[nested] = lengths[sides[nested] - FIRST_RULE]
        symbols[places] = FIRST_RULE + len(lengths) + rule
        symbols = np.delete(symbols, places + 1)
        rules.append(sides)
        expansion.append(expanded.sum(axis=0))
    left, right = np.concatenate(rules, axis=1) if rules else np.zeros((2, 0), dtype=np.int64)
    lengths = np.concatenate(expansion) if expansion else np.zeros(0, dtype=np.int64)
    return tuple(a.astype(np.int32) for a in (symbols, left, right, lengths))


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, expansion: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    offsets = np.cumsum(expansion, dtype=np.int64) - expansion
    flat = np.zeros(int(expansion.sum()), dtype=np.int32)
    for r in range(len(left)):  # a rule only uses earlier ones
        at = offsets[r]
        for side in (left[r], right[r]):
            if side >= FIRST_RULE:
                k = side - FIRST_RULE
                flat[at:at + expansion[k]] = flat[offsets[k]:offsets[k] + expansion[k]]
                at += expansion[k]
            else:
                flat[at] = side
                at += 1
    ruled = symbols >= FIRST_RULE
    source = np.concatenate([flat, symbols])
    starts = np.arange(len(symbols), dtype=np.int64) + len(flat)
    lengths = np.ones(len(symbols), dtype=np.int64)
    starts[ruled] = offsets[symbols[ruled] - FIRST_RULE]
    lengths[ruled] = expansion[symbols[ruled] - FIRST_RULE]
    return source[gather(starts, lengths)]


def pack(symbols: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, which compress better than whole numbers."""
    return symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<i4").ravel()


def decode_slice(block: dict, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block with unpacked symbols, expanding only those that cover them."""
    symbols, left, right, expansion = (np.asarray(block[c], dtype=np.int32) for c in ("symbols", "left", "right", "expansion"))
    lengths = np.ones(len(symbols), dtype=np.int64)
    ruled = symbols >= FIRST_RULE
    lengths[ruled] = expansion[symbols[ruled] - FIRST_RULE]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
    skipped = ends[first - 1] if first else 0
    return expand(symbols[first:last], left, right, expansion)[start - skipped:end - skipped]


def encode_blocks(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    """Turns a partition's documents, in order, into compressed blocks."""
    part, block = TaskContext.get().partitionId(), 0
    held: list[np.ndarray] = []
    doc_ids: list = []

    def packed() -> pa.RecordBatch:
        symbols, left, right, expansion = compress(np.concatenate(held))
        columns = [part, block, doc_ids, [len(h) for h in held], pack(symbols), left, right, expansion]
        return pa.record_batch([pa.array([c], type=field.type) for c, field in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)

    size = 0
    for batch in batches:
        keys = batch.column("doc_id").to_pylist()
        for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = batch.column("text").slice(first, TEXTS_AT_ONCE)
            for key, ids in zip(keys[first:first + TEXTS_AT_ONCE], encoder(tokenizer_path).encode(texts)):
                held.append(np.append(ids, np.int32(END_ID)))
                doc_ids.append(key)
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield packed()
                    held, doc_ids, size, block = [], [], 0, block + 1
    if held:
        yield packed()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encodes every document, ends it with ``END_ID`` and writes the blocks to ``path``.

    Null texts count as empty. Documents without an id come first; repeated rows are
    written one after the other. An empty table gives an empty set of files.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(
        lambda batches: encode_blocks(batches, tokenizer_path), BLOCK_SCHEMA
    ).write.mode("errorifexists").option("compression", "zstd").parquet(path)


def document_checks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decodes blocks into (doc_id, start, n_tokens, ids_crc32); ``base`` is the ids before the block."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = expand(unpack(row.symbols), *(np.asarray(a, dtype=np.int32) for a in (row.left, row.right, row.expansion)))
            lengths = np.asarray(row.lengths, dtype=np.int64)
            ends = np.cumsum(lengths)
            data = memoryview(ids.astype("<u4").tobytes())
            yield pd.DataFrame({
                "doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.base + ends - lengths, "n_tokens": lengths,
                "ids_crc32": [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, decoded from the files.

    ``start`` counts the ids of all documents before it: those of earlier partitions,
    from one total per partition, and those of earlier blocks of its own.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.select("part", "block", F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("total"))
    parts = totals.groupBy("part").agg(F.sum("total").alias("part_total"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.join(
        parts.select("part", F.coalesce(F.sum("part_total").over(earlier_parts), F.lit(0)).alias("_before")), "part"
    ).select("part", "block", (F.col("_before") + F.coalesce(F.sum("total").over(earlier_blocks), F.lit(0))).alias("base"))
    # stored, so Spark broadcasts them while they are few and leaves the blocks where they are
    return blocks.join(stored(bases, "block-bases"), ["part", "block"]).mapInPandas(
        document_checks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files in the shared scratch folder and reads them back."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_path)
    return read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every stored document in its token files."""
    return tokenized(read_documents(spark, folder))
