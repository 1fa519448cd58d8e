"""Removal of passages that repeat across documents, found by fixed-block anchors.

Every run of ``2 * ANCHOR`` words holds a whole block of the other copy when that
one is cut into blocks of ``ANCHOR`` words.  So the non-overlapping blocks of
all documents are the index, and every rolling window of ``ANCHOR`` words probes
it.  Around the hits, a second exchange compares windows of the full length;
windows that an earlier document holds too join up to the maximal exact repeats.

Hashes travel packed: one row holds those of many documents for one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import find_words, flat, hash_windows, hash_words, mixed, ranges, stretches, window_starts

# Texts are read in parts of about this many bytes; larger parts pack better.
PART_BYTES = 4 << 20
# Answers that are packed together before they go back to their documents.
ANSWERS = 2 << 20

_PACKED = "bucket int, probe boolean, keys binary, low binary, high binary, places binary"
_PACKED_NAMES = ["bucket", "probe", "keys", "low", "high", "places"]


def _cells(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary array with the bytes of ``values`` between consecutive edges."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _index(keys: np.ndarray, docs: np.ndarray, buckets: int, kind: str) -> pa.RecordBatch:
    """Distinct keys with the smallest and largest document that holds each, per bucket."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    lasts = np.append(firsts[1:], len(keys)) - 1 if len(firsts) else firsts
    keys, low, high = keys[firsts], docs[firsts], docs[lasts]
    place = _bucket(keys, buckets)
    order = np.argsort(place, kind="stable")
    names, at = np.unique(place[order], return_index=True)
    edges = np.append(at, len(order))
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array(np.zeros(len(names), bool)), _cells(keys[order].astype(kind), edges),
         _cells(low[order], edges), _cells(high[order], edges), _cells(np.zeros(0, "<u4"), edges * 0)], _PACKED_NAMES)


def _probes(keys: np.ndarray, docs: np.ndarray, places: np.ndarray | None, buckets: int, kind: str) -> pa.RecordBatch:
    """All keys per bucket, in document order: ``low`` has the documents and ``high`` how many keys each has."""
    place = _bucket(keys, buckets)
    order = np.argsort(place, kind="stable")
    place, docs = place[order], docs[order]
    names, at = np.unique(place, return_index=True)
    edges = np.append(at, len(order))
    runs = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (place[1:] != place[:-1]))) if len(docs) else at
    run_edges = np.searchsorted(runs, edges)
    carried = _cells(places[order].astype("<u4"), edges) if places is not None else _cells(np.zeros(0, "<u4"), edges * 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array(np.ones(len(names), bool)), _cells(keys[order].astype(kind), edges),
         _cells(docs[runs], run_edges), _cells(np.diff(np.append(runs, len(docs))).astype("<i8"), run_edges), carried], _PACKED_NAMES)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    return bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32)


def _short_key(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and last 32 bits: what is left of a key in an anchor exchange."""
    return (_bucket(keys, buckets).astype(np.uint64) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _anchors(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    size = window // 2
    for batch in stretches(batches, max_bytes=PART_BYTES):
        data, offsets = flat(batch.column("text"))
        starts, ends, first = find_words(data, offsets)
        at, counts = window_starts(first, size)
        long_enough = np.diff(first) >= window
        owner = np.repeat(np.arange(batch.num_rows), counts)
        use = long_enough[owner]
        at, owner = at[use], owner[use]
        keys = hash_windows(hash_words(data, starts, ends), size)[at] if len(at) else np.zeros(0, np.uint64)
        docs = batch.column("doc_id").to_numpy()[owner]
        block = (at - first[owner]) % size == 0
        yield _index(keys[block], docs[block], buckets, "<u4")
        yield _probes(keys, docs, None, buckets, "<u4")


def _answers(batches: Iterator[pa.RecordBatch], kind: str, homes: int,
             hit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Look up the probes of each bucket in its index, which comes first."""
    bucket, waiting, index = None, [], None
    docs_found: list[np.ndarray] = []
    values_found: list[np.ndarray] = []
    for batch in batches:
        for k in range(batch.num_rows):
            name, probe = batch.column("bucket")[k].as_py(), batch.column("probe")[k].as_py()
            keys = np.frombuffer(batch.column("keys")[k].as_buffer(), kind)
            low, high = (np.frombuffer(batch.column(c)[k].as_buffer(), "<i8") for c in ("low", "high"))
            if name != bucket:
                bucket, waiting, index = name, [], None
            if not probe:
                waiting.append((keys.copy(), low.copy(), high.copy()))
                continue
            if index is None:
                index, waiting = _merged(waiting, kind), []
            if not len(index[0]):
                continue
            docs = np.repeat(low, high)
            place = np.minimum(np.searchsorted(index[0], keys), len(index[0]) - 1)
            found = np.flatnonzero((index[0][place] == keys) & hit(index[1][place], index[2][place], docs))
            places = np.frombuffer(batch.column("places")[k].as_buffer(), "<u4")
            docs_found.append(docs[found])
            values_found.append(places[found].astype(np.uint64) if len(places) else
                                (np.uint64(name) << np.uint64(32)) | keys[found].astype(np.uint64))
        if sum(map(len, docs_found)) >= ANSWERS:
            yield _addressed(docs_found, values_found, homes)
            docs_found, values_found = [], []
    if docs_found:
        yield _addressed(docs_found, values_found, homes)


def _addressed(docs: list[np.ndarray], values: list[np.ndarray], homes: int) -> pa.RecordBatch:
    """Answers packed by the home of their document."""
    docs, values = np.concatenate(docs), np.concatenate(values)
    home = (mixed(docs.view(np.uint64)) % np.uint64(homes)).astype(np.int32)
    order = np.argsort(home, kind="stable")
    names, at = np.unique(home[order], return_index=True)
    edges = np.append(at, len(order))
    return pa.RecordBatch.from_arrays([pa.array(names), _cells(docs[order], edges), _cells(values[order], edges)], ["home", "docs", "found"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All answers of a partition, one row per document."""
    docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in batches:
        docs += [np.frombuffer(x.as_buffer(), np.int64).copy() for x in batch.column("docs")]
        found += [np.frombuffer(x.as_buffer(), np.uint64).copy() for x in batch.column("found")]
    docs, found = np.concatenate(docs), np.concatenate(found)
    order = np.argsort(docs, kind="stable")
    names, at = np.unique(docs[order], return_index=True)
    yield pa.RecordBatch.from_arrays([pa.array(names), _cells(found[order], np.append(at, len(order)))], ["doc_id", "found"])


def _merged(parts: list[tuple], kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, low, high = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, low, high = keys[order], low[order], high[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[firsts], np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)


def _windows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows of the full length that hold an anchor found in another document."""
    size = window // 2
    for batch in stretches(batches, max_bytes=PART_BYTES):
        data, offsets = flat(batch.column("text"))
        starts, ends, first = find_words(data, offsets)
        hashes = hash_words(data, starts, ends)
        found = np.unique(np.frombuffer(b"".join(batch.column("found").to_pylist()), np.uint64))
        hits = np.isin(_short_key(hash_windows(hashes, size), buckets), found)
        sums = np.append(0, np.cumsum(hits))
        at, counts = window_starts(first, window)
        owner = np.repeat(np.arange(batch.num_rows), counts)
        use = sums[at + window - size + 1] > sums[at]
        at, owner = at[use], owner[use]
        keys = hash_windows(hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
        docs = batch.column("doc_id").to_numpy()[owner]
        yield _index(keys, docs, buckets, "<u8")
        yield _probes(keys, docs, at - first[owner], buckets, "<u8")


def _clean(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in stretches(batches, max_bytes=PART_BYTES):
        totals, removed, texts = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            words = (text or "").encode().split()
            totals.append(len(words))
            if found:
                at = np.unique(np.frombuffer(found, np.uint64)).astype(np.int64)
                covered = np.zeros(len(words), bool)
                covered[ranges(at, np.full(len(at), window))] = True
                words = list(compress(words, (~covered).tolist()))
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def _exchanged(packed: DataFrame, kind: str, hit: Callable, buckets: int) -> DataFrame:
    """What each document's probes found, as one row per document."""
    laid = packed.repartition(buckets, "bucket").sortWithinPartitions("bucket", "probe")
    answers = laid.mapInArrow(lambda it: _answers(it, kind, buckets, hit), "home int, docs binary, found binary")
    return staged(answers.repartition(buckets, "home").mapInArrow(_by_document, "doc_id long, found binary"), "repeats")


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the passages that a document with a smaller id also has.

    A word goes if a run of ``window`` (an even number) words around it also
    starts in a document with a smaller id; runs are judged on the input texts.
    Returns the id, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single spaces.  A null text has no words; a row without an id is
    kept whole; rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    usable = named.where("doc_id is not null and text is not null")
    anchors = _exchanged(usable.mapInArrow(lambda it: _anchors(it, window, buckets), _PACKED), "<u4",
                         lambda low, high, docs: (low != docs) | (high != docs), buckets)
    near = usable.join(anchors, "doc_id")
    repeats = _exchanged(near.mapInArrow(lambda it: _windows(it, window, buckets), _PACKED), "<u8",
                         lambda low, high, docs: low < docs, buckets)
    cleaned = named.join(repeats, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        lambda it: _clean(it, window), "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumnRenamed("doc_id", id_column)


def repeats_job(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a checksum of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{location}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
