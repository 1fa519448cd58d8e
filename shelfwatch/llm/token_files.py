"""Token files: documents' ids under one canonical, length-limited Huffman code.

Code lengths come from the global counts of ids (package-merge).  A file is a
Parquet folder of blocks of about ``BLOCK_IDS`` ids in document order; a block
holds its bit stream and the bit offset of every ``CHECKPOINT``-th id, so blocks
are read independently and a block is decoded from all checkpoints at once, by
table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import Stage
from shelfwatch.llm.tokens import ENCODE_BYTES, encode_with_end, tokenizer_file
from shelfwatch.llm.words import stretches
from shelfwatch.session import fresh_dir

LONGEST_CODE = 20
CHECKPOINT = 512
BLOCK_IDS = 1 << 20

_BLOCK = "part int, block int, n_tokens long, doc_ids binary, missing_ids binary, lengths binary"


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents: their ids and lengths as plain arrays."""
    part, block = TaskContext.get().partitionId(), 0
    names: list[pa.Array] = []
    lengths: list[np.ndarray] = []
    ids: list[np.ndarray] = []

    def made() -> pa.RecordBatch:
        named = pa.chunked_array(names, pa.int64()).combine_chunks()
        values = np.concatenate(ids)
        small = values.astype("<u2") if values.max() < 1 << 16 else values.astype("<u4")
        cells = [part, block, len(values), named.fill_null(0).to_numpy().astype("<i8").tobytes(),
                 np.packbits(named.is_null().to_numpy(zero_copy_only=False)).tobytes(),
                 np.concatenate(lengths).astype("<u4").tobytes(), small.dtype.itemsize, small.tobytes()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds)],
                                          ["part", "block", "n_tokens", "doc_ids", "missing_ids", "lengths", "width", "ids"])

    for batch in stretches(batches, max_bytes=ENCODE_BYTES):
        values, offsets = encode_with_end(path, batch.column("text"), end_id)
        names.append(batch.column("doc_id"))
        lengths.append(np.diff(offsets))
        ids.append(values)
        if sum(map(len, ids)) >= BLOCK_IDS:
            yield made()
            block += 1
            names, lengths, ids = [], [], []
    if ids:
        yield made()


def _ids(width: int, raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, f"<u{width}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for width, raw in zip(batch.column("width").to_pylist(), batch.column("ids")):
            more = np.bincount(_ids(width, raw.as_buffer()))
            if len(more) > len(counts):
                counts, more = more, counts
            counts[:len(more)] += more
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes of more than {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < n)
        merged = merged[place]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1:len(merged) // 2 * 2:2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    step = np.int64(1) << (LONGEST_CODE - lengths[order])
    codes = np.empty(len(lengths), np.int64)
    codes[order] = (np.cumsum(step) - step) >> (LONGEST_CODE - lengths[order])
    return codes


def pack_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of ids and the bit offset of every CHECKPOINT-th one."""
    size = lengths[ids]
    ends = np.cumsum(size, dtype=np.int64)
    at = ends - size
    word = at >> 5
    placed = codes[ids].astype(np.uint64) << (64 - (at & 31) - size).astype(np.uint64)
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(ends[-1] >> 5) + 3, np.uint64)
    out[word[firsts]] = np.add.reduceat(placed >> np.uint64(32), firsts)
    out[word[firsts] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), firsts)
    return out.astype(">u4").tobytes(), at[::CHECKPOINT]


def unpack_bits(stream: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """Decode ``n`` ids, one from each checkpoint per step."""
    words = np.frombuffer(stream, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    tail = n - (len(at) - 1) * CHECKPOINT  # ids after the last checkpoint
    for step in range(min(n, CHECKPOINT)):
        if step == tail:
            at = at[:-1]
        seen = (pairs[at >> 5] >> (64 - LONGEST_CODE - (at & 31)).astype(np.uint64)) & np.uint64((1 << LONGEST_CODE) - 1)
        entry = table[seen]
        out[step, :len(at)] = entry >> 5
        at = at + (entry & 31)
    return out.T.ravel()[:n]


def _encode(batches: Iterator[pa.RecordBatch], ids: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    dense, codes = np.zeros((2, int(ids.max(initial=0)) + 1), np.int64)
    dense[ids], codes[ids] = lengths, canonical_codes(lengths)
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            stream, marks = pack_bits(_ids(row.column("width")[0].as_py(), row.column("ids")[0].as_buffer()), codes, dense)
            yield pa.RecordBatch.from_arrays(
                [*(row.column(c) for c in ("part", "block", "n_tokens", "doc_ids", "missing_ids", "lengths")),
                 pa.array([marks.astype("<u4").tobytes()]), pa.array([stream])],
                ["part", "block", "n_tokens", "doc_ids", "missing_ids", "lengths", "checkpoints", "stream"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending id order.

    ``path`` gets two Parquet folders: ``code`` (id, bits) and ``blocks``.  A
    null text is empty, a null id comes first, repeated rows are all written.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = named.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    plain = Stage(ordered.mapInArrow(lambda it: _tokenize(it, tokenizer, end_id), f"{_BLOCK}, width int, ids binary"), "token-ids")
    # One row per id of the vocabulary.
    counted = plain.table().select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids, counts = counted["id"].to_numpy(), counted["n"].to_numpy()
    order = np.argsort(ids)
    ids, lengths = ids[order], code_lengths(counts[order])
    spark.createDataFrame(pa.table({"id": ids.astype(np.int64), "bits": lengths})).coalesce(1).write.parquet(f"{path}/code")
    plain.table().mapInArrow(lambda it: _encode(it, ids, lengths), f"{_BLOCK}, checkpoints binary, stream binary") \
        .write.option("compression", "none").parquet(f"{path}/blocks")
    plain.discard()


def _decode(batches: Iterator[pa.RecordBatch], ids: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    codes = canonical_codes(lengths)
    table = np.zeros(1 << LONGEST_CODE, np.int64)
    for code, bits, value in zip(codes.tolist(), lengths.tolist(), ids.tolist()):
        table[code << (LONGEST_CODE - bits):(code + 1) << (LONGEST_CODE - bits)] = value << 5 | bits
    for batch in batches:
        for row in batch.to_pylist():
            marks = np.frombuffer(row["checkpoints"], "<u4")
            values = unpack_bits(row["stream"], marks, row["n_tokens"], table)
            sizes = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
            edges = np.append(0, np.cumsum(sizes))
            missing = np.unpackbits(np.frombuffer(row["missing_ids"], np.uint8), count=len(sizes)).astype(bool)
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(values.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=missing), pa.array(row["first"] + edges[:-1]),
                 pa.array(sizes), packed], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    code = spark.read.parquet(f"{path}/code").toPandas().sort_values("id")
    ids, lengths = code["id"].to_numpy(), code["bits"].to_numpy()
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part, so the running total over parts is small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    ahead = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside")) \
        .join(ahead, "part").select("part", "block", (F.col("inside") + F.col("ahead")).alias("first"))
    return (blocks.join(firsts, ["part", "block"])
            .mapInArrow(lambda it: _decode(it, ids, lengths), "doc_id long, start long, n_tokens long, ids binary"))


def token_files_job(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{location}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
