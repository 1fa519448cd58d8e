"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Pieces are dealt into groups, and each group is packed by best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences a group needs.  A
group keeps its well-filled sequences; as many of its emptiest ones as it has
above the bound, and the emptiest of all, are given up.  Documents from these
meet those of other groups in fewer groups, and are packed again, until one
group is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.llm.tokens import ENCODE_BYTES, encode_with_end, tokenizer_file
from shelfwatch.llm.words import stretches

# Pieces that are packed together, and groups that meet in one of the next round.
GROUP_PIECES = 1000
MERGED_GROUPS = 16


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in stretches(batches, max_bytes=ENCODE_BYTES):
        ids, offsets = encode_with_end(path, batch.column("text"), end_id)
        totals = np.diff(offsets)
        pieces = -(-totals // capacity)
        row = np.repeat(np.arange(len(totals)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        head = totals - (pieces - 1) * capacity  # the first piece takes the remainder
        start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
        length = np.where(piece == 0, head[row], capacity)
        edges = np.append(0, np.cumsum(length * 4)).astype(np.int32)
        packed = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), packed],
            ["doc_id", "piece", "start", "length", "ids"])


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least.

    Two families of dual-feasible functions: lengths below a limit count
    nothing and lengths that leave less than the limit count whole; and
    lengths rounded down to multiples of capacity/k."""
    if not len(lengths):
        return 0
    ordered = np.sort(lengths.astype(np.int64))
    sums = np.append(0, np.cumsum(ordered))
    limits = np.append(0, np.unique(ordered[ordered * 2 <= capacity]))
    low = np.searchsorted(ordered, limits)
    high = np.searchsorted(ordered, capacity - limits, side="right")
    best = int((-(-(sums[high] - sums[low]) // capacity) + len(ordered) - high).max())
    for k in range(1, 8):
        scaled = (k + 1) * ordered
        exact = scaled % capacity == 0
        total = np.where(exact, ordered * k, scaled // capacity * capacity).sum()
        best = max(best, int(-(-total // (capacity * k))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing: each piece's sequence and offset, and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    open_at: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a sequence has room r
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        fitting = rooms >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            chosen = open_at[left].pop()
            if not open_at[left]:
                rooms &= ~(1 << left)
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        sequence[k], offset[k] = chosen, capacity - left
        room[chosen] = left - need
        open_at.setdefault(left - need, []).append(chosen)
        rooms |= 1 << (left - need)
    return sequence, offset, room


def _group_packer(capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _pack_group(rows, capacity, turn, last)


def _pack_group(rows: pa.Table, capacity: int, turn: int, last: bool) -> pa.Table:
    lengths, group = rows.column("length").to_numpy(), rows.column("group")[0].as_py()
    order = np.argsort(rows.column("piece_key").to_numpy(), kind="stable")
    rows, lengths = rows.take(order), lengths[order]
    sequence, offset, room = best_fit(lengths, capacity)
    given_up = 0 if last else len(room) - lower_bound(lengths, capacity) + 1
    emptiest = np.argsort(-np.array(room), kind="stable")[:given_up]
    again = np.isin(sequence, emptiest[np.array(room)[emptiest] > 0])
    return pa.table({"piece_key": rows.column("piece_key"), "length": lengths, "group": np.full(len(lengths), group),
                     "sequence_id": (turn << 58) + (group << 24) + sequence, "offset": offset, "again": again})


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``(piece_key, sequence_id, offset)`` for pieces with a unique ``piece_key`` and a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    groups = -(-pieces.count() // GROUP_PIECES)
    waiting = pieces.select("piece_key", "length").withColumn("group", F.pmod(F.xxhash64("piece_key"), F.lit(max(groups, 1))))
    done: list[DataFrame] = []
    turn = 0
    while True:
        last = groups <= 1
        packed = staged(waiting.groupBy("group").applyInArrow(
            _group_packer(capacity, turn, last),
            "piece_key long, length long, group long, sequence_id long, offset long, again boolean"), "packed")
        done.append(packed.where("not again").select("piece_key", "sequence_id", "offset"))
        if last:
            return reduce(DataFrame.unionByName, done)
        groups = -(-groups // MERGED_GROUPS)
        waiting = packed.where("again").select("piece_key", "length", F.floor(F.col("group") / MERGED_GROUPS).alias("group"))
        turn += 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id",
                   text_column: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text is empty.  Only a
    document above the capacity is cut, into full pieces after a first one
    that may be shorter.  One row per piece: the id, ``piece``, ``start``,
    ``length``, the ``keep`` columns (expressions over ``ids``, the piece's
    little-endian 32-bit ids; by default ``ids`` itself), ``sequence_id`` and
    ``offset``, the piece's place in its sequence.  Repeated rows are packed
    each for itself; an empty table gives no rows.
    """
    keep = {"ids": F.col("ids")} if keep is None else keep
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    cut = named.mapInArrow(lambda it: _cut(it, tokenizer, capacity, end_id),
                           "doc_id long, piece int, start long, length long, ids binary")
    pieces = staged(cut.select("doc_id", "piece", "start", "length", *(c.alias(n) for n, c in keep.items()),
                               F.monotonically_increasing_id().alias("piece_key")), "pieces")
    places = pack_pieces(pieces, capacity)
    return (pieces.join(places, "piece_key").drop("piece_key").withColumnRenamed("doc_id", id_column))


def packing_job(spark: SparkSession, location: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep={"ids_crc32": F.crc32("ids")})
