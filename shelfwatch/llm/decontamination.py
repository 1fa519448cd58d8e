"""Benchmark decontamination: n-gram seeds, then local alignment.

All word n-grams of a test item are its seeds, as an edit can leave any of them.
Where a document holds a seed and enough of the item's words around it, the
passage is aligned with the item (Smith-Waterman over words), so edited copies
score by how much of the item they keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import PUNCTUATION, find_words, flat, hash_windows, hash_words, lowered, ranges, stretches, window_starts

SEED_WORDS = 3
# Test items are sent to the tasks in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20
GAP, MISMATCH = 0.5, 0.5


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts (lower case, no punctuation) and each text's first word."""
    data, offsets = flat(texts)
    data = lowered(data)
    # Capitals from U+00C0 to U+00DE: their second byte is 32 below the small letter's.
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data[1:][capital] += 0x20
    starts, ends, first = find_words(data, offsets, PUNCTUATION)
    return hash_words(data, starts, ends), first


@dataclass
class Items:
    """One block of test items: their words, and seeds in ascending order."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        words, first = _word_hashes(table.column("text").combine_chunks())
        size = np.minimum(SEED_WORDS, np.diff(first))
        parts = []
        for n in range(1, SEED_WORDS + 1):  # an item with fewer words has one shorter seed
            at, counts = window_starts(first, n)
            item = np.repeat(np.arange(len(size)), counts)
            use = size[item] == n
            parts.append((hash_windows(words, n)[at[use]] if use.any() else np.zeros(0, np.uint64), item[use], at[use] - first[item[use]]))
        seeds, item, place = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(seeds, kind="stable")
        return cls(table.column("item_id").to_numpy(), words, first, seeds[order], item[order], place[order])


def _seed_hits(words: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts hold a wanted seed: text, word number, and the seed's place in ``wanted`` (distinct, ascending)."""
    found = []
    marked = np.zeros(1 << 20, bool)
    marked[wanted >> np.uint64(44)] = True
    for n in range(1, SEED_WORDS + 1):
        at, counts = window_starts(first, n)
        if not len(at) or not len(wanted):
            continue
        keys = hash_windows(words, n)[at]
        likely = np.flatnonzero(marked[keys >> np.uint64(44)])
        place = np.minimum(np.searchsorted(wanted, keys[likely]), len(wanted) - 1)
        hit = wanted[place] == keys[likely]
        found.append((np.repeat(np.arange(len(counts)), counts)[likely[hit]], at[likely[hit]], place[hit]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score (one per shared word, less for edits) and the passage word after its end."""
    slope = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        new = np.maximum(row - GAP, 0.0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _leaks(batches: Iterator[pa.RecordBatch], items: Items, similarity: float) -> Iterator[pa.RecordBatch]:
    wanted, begins, counts = np.unique(items.seeds, return_index=True, return_counts=True)
    sizes = np.diff(items.first)
    for batch in stretches(batches):
        words, first = _word_hashes(batch.column("text"))
        text, at, seed = _seed_hits(words, first, wanted)
        each = counts[seed]
        entry = ranges(begins[seed], each)
        text, at = np.repeat(text, each), np.repeat(at, each)
        item = items.item[entry]
        begin = at - items.place[entry]  # where the item would start
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        slack = sizes[item] // 4 + 2
        parted = np.ones(len(text), bool)
        parted[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > slack[1:])
        edges = np.append(np.flatnonzero(parted), len(text))
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            k, t, pad = int(item[a]), int(text[a]), int(slack[a])
            low, high = max(int(begin[a]) - pad, int(first[t])), min(int(begin[b - 1] + sizes[k]) + pad, int(first[t + 1]))
            own, passage = items.words[items.first[k]:items.first[k + 1]], words[low:high]
            if np.isin(own, passage).sum() < similarity * len(own):  # no alignment scores more than the shared words
                continue
            score, end = align(own, passage)
            if score >= similarity * len(own):
                length = align(own[::-1], passage[:end][::-1])[1]
                row = (t, k, score / len(own), low + end - length - int(first[t]), low + end - int(first[t]))
                if not rows or rows[-1][:2] != row[:2] or row[3] >= rows[-1][4]:
                    rows.append(row)
                elif score / len(own) > rows[-1][2]:  # seeds that an item repeats lead to one passage more than once
                    rows[-1] = row
        picked = pa.array([r[0] for r in rows], pa.int64())
        ids = pa.array([int(items.ids[r[1]]) for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(picked), ids, *(pa.array([r[c] for r in rows], kind) for c, kind in
                                                        enumerate([pa.float64(), pa.int64(), pa.int64()], 2))],
            ["doc_id", "item_id", "similarity", "first_word", "end_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.5, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of documents that copy a test item, exactly or with edits.

    One row per passage: document id, item id, ``similarity`` (alignment score
    over the item's words), and the passage as word numbers ``first_word`` to
    ``end_word`` (exclusive; words are parted by white space and punctuation).
    A copy is found if it keeps three words of the item in a row.  Items and
    texts that are null or wordless match nothing.  Test items are
    read in blocks of bounded size, each held against all documents.
    """
    docs = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.where(F.col(item_text).isNotNull() & F.col(item_column).isNotNull()) \
        .select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    schema = "doc_id long, item_id long, similarity double, first_word long, end_word long"
    found = [docs.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        held = Items.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        found.append(docs.mapInArrow(_leak_finder(held, similarity), schema))
    leaks = staged(reduce(DataFrame.unionByName, found), "leaks")
    return leaks.withColumnsRenamed({"doc_id": id_column, "item_id": item_column} if id_column != item_column else {})


def _leak_finder(items: Items, similarity: float):
    return lambda it: _leaks(it, items, similarity)


def decontamination_job(spark: SparkSession, location: str) -> DataFrame:
    """Passages of the test items found in the documents."""
    return find_leaks(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/benchmark.parquet"))
