"""Vectorised word hashing of text batches with numpy, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Text handled at once, which takes about 30 times as much memory; a longer single text is a chunk of its own.
CHUNK_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)

# Words are runs of digits, letters and bytes beyond ASCII; A-Z counts as a-z.
WORD_BYTES = np.zeros(256, dtype=np.uint64)
for _range in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    WORD_BYTES[list(_range)] = list(_range)
WORD_BYTES[0x41:0x5B] = WORD_BYTES[0x61:0x7B]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


def slices(lengths: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """(first, end) of consecutive runs of about ``limit`` in total length."""
    first, size = 0, 0
    for i, length in enumerate(lengths):
        size += length
        if size >= limit:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(lengths):
        yield first, len(lengths)


def encoded_text(text: str | None) -> bytes:
    """The text's bytes; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(encoded: list[bytes], table: np.ndarray = WORD_BYTES,
                prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes in order, number of words of each text); ``prefix`` hashes only so many bytes of a word.

    A word's hash is a polynomial of its bytes, taken as a difference of running
    sums and shifted back to the word's start, so no loop over words is needed.
    """
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    codes = table[data]
    inside = codes > 0
    edge = np.diff(inside.astype(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    with np.errstate(over="ignore"):
        base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
        powers = np.full(len(data), base, dtype=np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        codes *= powers
        sums = np.cumsum(codes, out=codes)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        powers.fill(inverse)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        last = ends - 1 if prefix is None else np.minimum(ends - 1, starts + prefix - 1)
        hashes = mixed((sums[last] - before) * powers[starts])
    bounds = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return hashes, counts


def shingle_hashes(encoded: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes in order, number of shingles of each text).

    A text with fewer than ``width`` words, but not none, has one shingle of them all.
    """
    words, counts = word_hashes(encoded)
    n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first_word = np.cumsum(counts) - counts
    at = np.repeat(first_word - (np.cumsum(n) - n), n) + np.arange(n.sum())
    end = np.repeat(first_word + counts, n)
    with np.errstate(over="ignore"):
        total = np.zeros(len(at), dtype=np.uint64)
        for k in range(width):
            word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
            total = total * np.uint64(_BASE) + np.where(at + k < end, word, np.uint64(0))
        return mixed(total), n
