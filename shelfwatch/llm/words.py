"""Words, shingles and windows of whole text columns as numpy arrays.

An Arrow text column is one byte buffer with offsets.  Word boundaries and
hashes are computed over that buffer at once, so no Python object is made per
word.  Words are ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are handled in stretches of about this many bytes; a longer text stays whole.
STRETCH_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space and ASCII punctuation.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x09, 0x0E), *range(0x20, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_KEYS = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def stretches(batches: Iterator[pa.RecordBatch], text: str = "text",
              max_bytes: int = STRETCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part stay near ``max_bytes``."""
    for batch in batches:
        sizes = np.diff(flat(batch.column(text))[1])
        part = np.cumsum(sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each
    text.  ``gaps`` says which bytes part words."""
    inside = ~gaps[data]
    filled = offsets[1:] > offsets[:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edge = offsets[1:][filled] - 1
    closes[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    tables = []
    for factor in (base, inverse):
        table = np.full(n, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table, out=table))
    return tables[0], tables[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up, down = _power_table(1 << max(20, int(n).bit_length()))
    return up[:n], down[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = _BYTE_KEYS[data]
    terms *= up[:-1]
    np.cumsum(terms, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, by its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[:len(words) - size + 1] + np.uint64(size))


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that begin a window of ``size`` words of one text,
    and how many windows each text has."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts), counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` numbers each, joined."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's ``size``-word shingles in lower case,
    ascending, and the offset of each text's set.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    data, offsets = flat(texts)
    data = lowered(data)
    starts, ends, first = find_words(data, offsets)
    hashes = hash_words(data, starts, ends)
    at, counts = window_starts(first, size)
    values = hash_windows(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), counts)
    lengths = np.diff(first)
    for n in range(1, size):
        short = np.flatnonzero(lengths == n)
        if len(short):
            values = np.concatenate([values, hash_windows(hashes, n)[first[short]]])
            owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[fresh], owner[fresh]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))
