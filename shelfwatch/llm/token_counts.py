"""Word-piece token counts by a linear longest-match automaton.

The vocabulary is a trie whose nodes carry a failure link and the number of
pieces that following it completes.  One pass over a word then gives how many
pieces greedy longest-match splitting makes, without building any of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import byte_names, tokenizer_file
from shelfwatch.llm.words import find_words, flat, lowered, stretches

# Distinct words whose counts a process remembers.
REMEMBERED = 600_000
# As in word-piece splitting, every ASCII punctuation mark is a word of its own.
_PARTS = re.compile(rb"[!-/:-@\[-`{-~]|[^!-/:-@\[-`{-~]+")


class PieceCounter:
    """Greedy longest-match counts for a vocabulary of word starts and of continuing pieces."""

    def __init__(self, starts: Iterable[bytes], following: Iterable[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        self.link, self.pops = [-1, -1], [0, 0]
        parent, last, ends = [-1, -1], [0, 0], set()
        for root, pieces in ((0, starts), (1, following)):
            for piece in pieces:
                node = root
                for byte in piece:
                    key = node << 8 | byte
                    if key not in self.step:
                        self.step[key] = len(parent)
                        parent.append(node)
                        last.append(byte)
                        self.link.append(-1)
                        self.pops.append(0)
                    node = self.step[key]
                if piece:
                    ends.add(node)
        depth = [0, 0]
        for node in range(2, len(parent)):
            depth.append(depth[parent[node]] + 1)
        for node in sorted(range(2, len(parent)), key=depth.__getitem__):
            if node in ends:
                self.link[node], self.pops[node] = 1, 1
                continue
            above, popped = self.link[parent[node]], self.pops[parent[node]]
            while above >= 0 and above << 8 | last[node] not in self.step:
                popped += self.pops[above]
                above = self.link[above]
            if above >= 0:
                self.link[node], self.pops[node] = self.step[above << 8 | last[node]], popped

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 if it can't be split into pieces."""
        node, pieces = 0, 0
        for byte in word:
            while (following := self.step.get(node << 8 | byte)) is None:
                if self.link[node] < 0:
                    return 1
                pieces += self.pops[node]
                node = self.link[node]
            node = following
        while node != 1:
            if self.link[node] < 0:
                return 1
            pieces += self.pops[node]
            node = self.link[node]
        return pieces


def read_vocabulary(path: str) -> set[bytes]:
    """The byte strings of a byte-level tokenizer file, without marks of word ends."""
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    byte = {name: value for value, name in byte_names().items()}
    return {bytes(byte[c] for c in name.removesuffix("</w>")) for name in names}


@lru_cache(maxsize=2)
def _counter(path: str) -> tuple[PieceCounter, dict[bytes, int]]:
    pieces = read_vocabulary(path)
    return PieceCounter(pieces, pieces), {}


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter, known = _counter(path)
    for batch in stretches(batches, max_bytes=4 << 20):
        data, offsets = flat(batch.column("text"))
        data = lowered(data)
        starts, _, first = find_words(data, offsets)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        if len(known) > REMEMBERED:
            known.clear()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        for word in distinct:
            if word not in known:
                known[word] = sum(map(counter.count, _PARTS.findall(word.strip())))
        counts = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        sums = np.append(0, np.cumsum(counts[words.indices.to_numpy()])) if len(starts) else np.zeros(1, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]])],
                                         ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_words`` and ``n_tokens`` of every document, by the pieces of a tokenizer file.

    Words are parted by white space and taken with A to Z in lower case.  A
    null or empty text has none; repeated rows and rows without id are counted.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(lambda it: _count(it, vocabulary), f"doc_id {kind}, n_words long, n_tokens long") \
        .withColumnRenamed("doc_id", id_column)


def token_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Word-piece token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{location}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
