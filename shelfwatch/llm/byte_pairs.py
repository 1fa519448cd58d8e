"""Byte-level BPE by a file of ranks, and back to bytes.

A split pattern parts each text into pieces, and every piece is merged by
itself: of its neighbouring tokens, the pair with the lowest rank becomes one
token, the leftmost first, until no pair has a rank.  A segment tree over the
byte positions of a piece holds the lowest rank at its root, so a merge costs a
few logarithmic updates and a piece of a million bytes is no trouble.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import tokenizer_file
from shelfwatch.llm.words import flat, ranges, stretches

# How texts are parted for rank files of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct stretches whose ids a process remembers; past it, it starts afresh.
REMEMBERED = 600_000

# Stands for the rank of a pair that has none; ranks are lower.
_NO_RANK = 1 << 30
_NONE = _NO_RANK << 32
_POSITION = (1 << 32) - 1

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_ASCII = np.arange(256) < 0x80
# The last bytes of white space beyond ASCII; no text is cut after one.
_WIDE_GAP_END = np.zeros(256, bool)
_WIDE_GAP_END[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the lowest-ranked pair merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    pairs, rank = len(piece) - 1, ranks.get
    # The leaf of a position holds the rank of the pair that begins there, followed by the position.
    tree = [0] * pairs + [rank(piece[i:i + 2], _NO_RANK) << 32 | i for i in range(pairs)]
    for node in range(pairs - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    ends = list(range(1, pairs + 2))  # where the token that begins here ends
    before = list(range(-1, pairs + 1))  # where the token before it begins
    while (lowest := tree[1]) < _NONE:
        at = lowest & _POSITION
        gone = ends[at]
        end = ends[at] = ends[gone]
        before[end] = at
        changed = [(at, rank(piece[at:ends[end]], _NO_RANK) if end <= pairs else _NO_RANK)]
        if gone < pairs:
            changed.append((gone, _NO_RANK))
        if at:
            changed.append((before[at], rank(piece[before[at]:end], _NO_RANK)))
        for position, low in changed:
            node = pairs + position
            tree[node] = low << 32 | position
            while node > 1:
                left, right = tree[node], tree[node ^ 1]
                node >>= 1
                low = left if left < right else right
                if tree[node] == low:
                    break
                tree[node] = low
    ids, at = [], 0
    while at <= pairs:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=1)
def _stand_ins() -> dict[int, str]:
    """Characters that the installed ``regex`` and ``tiktoken`` class differently, as
    they follow different versions of Unicode, each with one of the class it has in ``tiktoken``."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}

    def differing(pattern: str) -> tuple[set[str], set[str]]:
        theirs = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        here, there = set(regex.findall(pattern, characters)), set(bytes(theirs.encode_ordinary(characters)).decode())
        return here ^ there, there - here

    (letters, more_letters), (numbers, more_numbers) = differing(r"\p{L}"), differing(r"\p{N}")
    return {ord(c): "é" if c in more_letters else "²" if c in more_numbers else "€" for c in letters | numbers}


class PairEncoder:
    """Ids of Arrow text columns by a rank file.  Equal stretches of text are encoded once."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(path)
        self.pieces = regex.compile(pattern)
        self.known: dict[bytes, bytes] = {}
        tokens = sorted(self.ranks.items(), key=lambda item: item[1])
        self.bytes = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)
        self.lengths = np.zeros(tokens[-1][1] + 1, np.int64)
        self.lengths[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def split(self, text: str) -> list[str]:
        """The pieces of a text."""
        if text.isascii():
            return self.pieces.findall(text)
        return [text[m.start():m.end()] for m in self.pieces.finditer(text.translate(_stand_ins()))]

    def _read(self, stretch: bytes) -> bytes:
        ids = self.known.get(stretch)
        if ids is None:
            found = array("I")
            for piece in self.split(stretch.decode()):
                found.extend(merge_pairs(piece.encode(), self.ranks))
            ids = self.known[stretch] = found.tobytes()
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in order, and the offset of each text's ids; null is empty."""
        data, offsets = flat(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.known) > REMEMBERED:
            self.known = {}
        edges = _cuts(data, offsets)
        grouped = pa.BinaryArray.from_buffers(
            pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        found = list(map(self._read, grouped.dictionary.to_numpy(zero_copy_only=False).tolist()))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        numbers = grouped.indices.to_numpy()
        lengths = sizes[numbers]
        ids = np.frombuffer(b"".join(found), np.uint32)[ranges((np.cumsum(sizes) - sizes)[numbers], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[np.searchsorted(edges, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])].tobytes()


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their pieces: at the ends of texts, before
    white space that follows none, and between an ASCII letter and an ASCII byte that is none."""
    before, after = data[:-1], data[1:]
    wide = _WIDE_GAP_END[before]
    wide[1:] &= data[:-2] != 0xC3  # letters such as à
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = _GAP[after] & ~_GAP[before] & ~wide | _LETTER[before] & _ASCII[after] & ~_LETTER[after]
    cut[offsets] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> PairEncoder:
    return PairEncoder(path, pattern)


def encode_texts(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The token ids of every text: the id column and ``ids``.

    ``ranks`` is the path of a rank file that every executor has.  Strings that
    look like special tokens are ordinary text.  A null or empty text has no
    ids; repeated rows and rows without an id are encoded as they are; other
    columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stretches(batches, max_bytes=4 << 20):
            ids, offsets = _encoder(ranks, pattern).encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def digests(encoded: DataFrame, ranks: str, id_column: str = "doc_id") -> DataFrame:
    """Decode ``ids`` and give, for every row, their number and the SHA-256 of the ids,
    as decimal numbers joined by commas, and of the decoded bytes."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, SPLIT_PATTERN)
        for batch in batches:
            lists = batch.column("ids")
            offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            spans = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(offsets).astype(np.int64)),
                pa.array([hashlib.sha256(",".join(map(str, s.tolist())).encode()).hexdigest() for s in spans], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(s)).hexdigest() for s in spans], pa.string()),
            ], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(F.col(id_column).alias("id"), "ids").mapInArrow(
        digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)


def byte_pairs_job(spark: SparkSession, location: str) -> DataFrame:
    """Every document encoded, decoded again, and both summed up as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return digests(encode_texts(spark.read.parquet(f"{location}/documents.parquet"), ranks), ranks)
