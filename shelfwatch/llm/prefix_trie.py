"""The prefix trie of conversations, built from burst containers.

A conversation is a path of turns from a root, and conversations with equal
openings share nodes.  All paths start in one container.  A container with too
many different paths bursts: the turns that all its paths share become the head
of a subtrie, and the rest goes to one container for each next turn.  A
container that stays is small, so one task sorts its paths and sweeps them into
nodes.  Containers burst in parallel, and a crowded opening is split like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import Stage, staged

# A container with more different paths than this bursts.
CONTAINER_PATHS = 2000

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_SWEPT = f"{NODES}, container string, parent string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()
# A turn is the MD5 of its role and text, then the length of the text in bytes.
_LENGTH_AT = 16


def _turn(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.unhex(F.concat(key, F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, its turns in order; the root comes first.

    Only hashes travel, 20 bytes a turn.  ``conversations`` may name
    conversations without turns."""
    rows = turns.select("conv_id", F.struct(F.col("turn").alias("at"), _turn(F.col("role"), F.col("text")).alias("turn")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    root = F.array(F.unhex(F.lit("00" * 20)))
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["turn"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.concat(root, ordered).alias("path"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its rows, which come in order; ids are read as a stream."""
    path, size, low, digest = None, 0, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([path], pa.list_(pa.binary())), pa.array([size], pa.int64()), pa.array([low], pa.int64()),
            pa.array([digest.hexdigest()])], ["path", "n_convs", "conv_id", "ends_sha256"])

    done: list[pa.RecordBatch] = []
    for batch in batches:
        for other, count, first, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "low", "ids"))):
            if other == path:
                digest.update(b",")
                size += count
            else:
                if path is not None:
                    done.append(row())
                path, size, low, digest = other, count, first, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if path is not None:
        yield row()


def different_paths(paths: DataFrame) -> DataFrame:
    """Each different path once: how many conversations take it, the lowest id and the SHA-256 of all ids.

    Ids are first joined in blocks of 65,536 numbers, so that a path that very many take arrives in few rows."""
    blocks = paths.groupBy("path", F.shiftright("conv_id", 16).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.select("path", "block", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("low"),
                           F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        _digest_ends, "path array<binary>, n_convs long, conv_id long, ends_sha256 string")


def _burst(rows: DataFrame, most: int) -> tuple[Stage, DataFrame, DataFrame] | None:
    """Heads of the containers that are too large, the rows that stay, and those that go on; None if all stay."""
    lowest, highest = F.min("path").alias("lowest"), F.max("path").alias("highest")
    full = rows.groupBy("container").agg(
        F.count(F.lit(1)).alias("n"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("parent_conv_id").alias("parent_conv_id"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        lowest, highest).where(F.col("n") > most)
    # What the first and the last path share, all share.
    parts = F.array_position(F.zip_with("lowest", "highest", lambda a, b: a.eqNullSafe(b)), False) - 1
    heads = Stage(full.withColumn("run", F.slice("lowest", F.lit(1), parts.cast("int"))).drop("lowest", "highest", "n"), "trie_heads")
    if heads.table().isEmpty():
        heads.discard()
        return None
    marks = heads.table().select("container", F.size("run").alias("_run"), F.col("conv_id").alias("_low"))
    met = rows.join(marks, "container", "left")
    rest = F.expr("slice(path, _run + 1, size(path))")
    onward = met.where("_run is not null").select(
        # The path's rest is empty where it ends in the head.
        F.when(F.size("path") > F.col("_run"), F.md5(F.concat(F.col("container").cast("binary"), F.expr("get(path, _run)")))).alias("container"),
        F.col("container").alias("parent"), F.col("_low").alias("parent_conv_id"), (F.col("depth") + F.col("_run")).alias("depth"),
        rest.alias("path"), "n_convs", "conv_id", "ends_sha256")
    return heads, met.where("_run is null").drop("_run", "_low"), onward


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container from its paths, which come sorted."""
    names = ["container", "parent", "parent_conv_id", "depth", "path", "n_convs", "conv_id", "ends_sha256"]
    nodes: list[list] = []  # parent's place, length of the last text, then the columns of a node
    open_nodes: list[int] = []
    container, head, last = None, (None, None, 0), []

    def finish() -> pa.RecordBatch:
        for node in reversed(nodes):
            above, length, low, _, count, children, leaves, saved, _ = node
            node[6] = leaves = leaves if children else 1
            node[7] = saved = saved + (count - 1) * length
            if above is not None:
                parent = nodes[above]
                parent[2] = min(parent[2], low)
                parent[4] += count
                parent[5] += 1
                parent[6] += leaves
                parent[7] += saved
        _, _, lows, depths, counts, children, leaves, saved, ends = zip(*nodes)
        parents = [head[1], *(nodes[node[0]][2] for node in nodes[1:])]
        below = len(nodes) - 1
        return pa.RecordBatch.from_arrays([
            *(pa.array(c, pa.int64()) for c in (lows, depths, parents, counts, children, leaves, saved)), pa.array(ends, pa.string()),
            pa.array([container] + [None] * below, pa.string()), pa.array([head[0]] + [None] * below, pa.string())],
            [*(c.split()[0] for c in _SWEPT.split(", "))])

    for batch in batches:
        done = []
        for found, parent, parent_low, depth, path, count, low, ends in zip(*(batch.column(c).to_pylist() for c in names)):
            if found != container:
                if nodes:
                    done.append(finish())
                nodes, open_nodes, last = [], [], []
                container, head = found, (parent, parent_low, depth)
            shared = 0
            for a, b in zip(last, path):
                if a != b:
                    break
                shared += 1
            del open_nodes[shared:]
            for turn in path[shared:]:
                above = open_nodes[-1] if open_nodes else None
                open_nodes.append(len(nodes))
                nodes.append([above, int.from_bytes(turn[_LENGTH_AT:]), low, depth + len(open_nodes) - 1, 0, 0, 0, 0, _NO_ENDS])
            node = nodes[open_nodes[-1]]
            node[2], node[4], node[8], last = min(node[2], low), count, ends, path
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if nodes:
        yield finish()


def _head_nodes(heads: DataFrame, ends: DataFrame, below: DataFrame) -> DataFrame:
    """Nodes of burst heads from what lies below them.  ``ends`` are the paths that end in a head."""
    sums = below.groupBy(F.col("parent").alias("container")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("_saved"))
    ended = ends.select(F.col("parent").alias("container"), F.col("ends_sha256").alias("_ends"))
    rows = heads.join(sums, "container").join(ended, "container", "left")
    placed = rows.select("*", F.size("run").alias("_size"), F.posexplode("run").alias("_at", "_turn")).drop("run")
    length = F.conv(F.hex(F.substring("_turn", _LENGTH_AT + 1, 4)), 16, 10).cast("long")
    # Bytes of the texts from this turn to the end of the run.
    placed = placed.withColumn("_tail", F.sum(length).over(Window.partitionBy("container").orderBy(F.desc("_at"))))
    top, bottom = F.col("_at") == 0, F.col("_at") == F.col("_size") - 1
    return placed.select(
        "conv_id", (F.col("depth") + F.col("_at")).alias("depth"), F.when(top, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(bottom, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("_saved") + (F.col("n_convs") - 1) * F.col("_tail")).alias("saved_tokens"),
        F.when(bottom, F.coalesce("_ends", F.lit(_NO_ENDS))).otherwise(F.lit(_NO_ENDS)).alias("ends_sha256"),
        F.when(top, F.col("container")).alias("container"), F.when(top, F.col("parent")).alias("parent"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = CONTAINER_PATHS) -> DataFrame:
    """One row per node of the trie of conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns go in order of ``turn``, null first, and of a
    hash where it ties; repeated rows are turns of their own.  A null role or
    text is an empty one, and turns without a conversation are left out.
    ``conversations`` may name further conversations, without turns.

    A node stands for the conversations that begin with the same ``depth``
    turns; ``conv_id`` is their lowest id and ``n_convs`` their number.  The root
    has depth 0 and no parent.  ``saved_tokens`` adds up, over the node and all
    below it, the bytes of the last text that all but one of its conversations
    needn't store again.  ``ends_sha256`` is the SHA-256 of the ids of the
    conversations that end at the node, ascending and joined by commas.
    A table without conversations has no nodes.
    """
    null = F.lit(None)
    rows = staged(different_paths(conversation_paths(turns, conversations)).select(
        F.lit("").alias("container"), null.cast("string").alias("parent"), null.cast("long").alias("parent_conv_id"),
        F.lit(0).cast("long").alias("depth"), "path", "n_convs", "conv_id", "ends_sha256"), "trie_paths")
    kept, bursts = [], []
    while (burst := _burst(rows, most)) is not None:
        heads, stays, onward = burst
        rows = staged(onward, "trie_paths")
        kept.append(stays)
        bursts.append((heads, rows.where("container is null")))
        rows = rows.where("container is not null")
    for stays in kept:
        rows = rows.unionByName(stays)
    swept = rows.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_sweep, _SWEPT)
    parts = [staged(swept, "trie_nodes")]
    for heads, ends in reversed(bursts):
        tops = parts[0].where("parent is not null")
        for part in parts[1:]:
            tops = tops.unionByName(part.where("parent is not null"))
        parts.append(staged(_head_nodes(heads.table(), ends, tops), "trie_nodes"))
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes.drop("container", "parent")
