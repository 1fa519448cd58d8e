"""Near-duplicate groups: an inverted join on signature coordinates.

Each document's distinct word shingles give a signature of ``COORDINATES``
values; a value combines ``ROWS`` minimum hashes, so two documents with
similarity s agree on one coordinate with probability s**ROWS.  Documents are
posted under every (coordinate, value) pair.  In a posting list, each document
is first paired only with the list's head, so the pairs grow with the lists,
not with their squares; pairs are confirmed on their full shingle sets.  Lists
whose documents all fell into one group are then skipped.  In the others, the
coordinates that documents of different groups share are counted, and pairs
above a match threshold are confirmed in place.  A pair at similarity 0.8 is
missed with a probability of about 1e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import mixed, ranges, shingle_sets, stretches

COORDINATES = 32
ROWS = 4
# Coordinates that a pair shares at least.  At similarity 0.8 the mean is 13.
MATCHES = 2
# Documents compared with one copy of their partner's shingles in one go.
BLOCK = 64
# Documents of one posting list that one step compares with each other.
LIST_BLOCK = 256

_SEEDS = np.random.default_rng(11).integers(0, 2**32, (COORDINATES * ROWS, 2), dtype=np.uint32) | np.uint32(1)


def _coordinates(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The signature of each non-empty set: one row per set."""
    elements = (values >> np.uint64(32)).astype(np.uint32)
    work, shifted = np.empty_like(elements), np.empty_like(elements)
    out = np.zeros((len(offsets) - 1, COORDINATES), np.uint64)
    for k, (seed, factor) in enumerate(_SEEDS):
        np.bitwise_xor(elements, seed, out=work)
        np.multiply(work, factor, out=work)
        np.right_shift(work, np.uint32(15), out=shifted)
        np.bitwise_xor(work, shifted, out=work)
        np.multiply(work, np.uint32(0x2C1B3C6D), out=work)
        lowest = np.minimum.reduceat(work, offsets[:-1]).astype(np.uint64)
        column = k // ROWS
        out[:, column] = mixed(out[:, column] * np.uint64(0x9E3779B97F4A7C15) + lowest + np.uint64(column + 1))
    return out


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in stretches(batches):
        values, offsets = shingle_sets(batch.column("text"), size)
        counts = np.diff(offsets)
        filled = counts > 0
        sums = np.zeros((2, len(values) + 1), np.uint64)
        np.cumsum(values, out=sums[0, 1:])
        np.cumsum(mixed(values), out=sums[1, 1:])
        signatures = np.zeros((0, COORDINATES), np.uint64)
        if filled.any():
            signatures = _coordinates(values, np.append(offsets[:-1][filled], len(values)))
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(filled * COORDINATES)).astype(np.int32)),
            pa.array(signatures.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts.astype(np.int64)),
             *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums), lists],
            ["id", "n_shingles", "sum_a", "sum_b", "coordinates"])


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of different groups, one list cell at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("posting", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            if held and any(held[-1].column(c)[0] != part.column(c)[0] for c in ("posting", "low", "high")):
                yield _links_in_cell(held, size, percent)
                held = []
            held.append(part)
    if held:
        yield _links_in_cell(held, size, percent)


def _links_in_cell(parts: list[pa.RecordBatch], size: int, percent: int) -> pa.RecordBatch:
    cell = pa.Table.from_batches(parts).combine_chunks()
    _, group, sizes = np.unique(cell.column("component").to_numpy(), return_inverse=True, return_counts=True)
    # The largest group comes last, in one piece even if others are as large: its own pairs are never looked at.
    cell = cell.take(np.lexsort((group, sizes[group])))
    ids, groups, block = (cell.column(c).to_numpy() for c in ("id", "component", "part"))
    signatures = cell.column("coordinates").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    posting, one_block = cell.column("posting")[0].as_py(), cell.column("low")[0] == cell.column("high")[0]
    sets = [shingle_sets(part.column("text"), size) for part in stretches(cell.to_batches())]
    values = np.concatenate([v for v, _ in sets])
    offsets = np.append(0, np.cumsum(np.concatenate([np.diff(o) for _, o in sets])))
    lengths = np.diff(offsets)
    found: list[tuple[int, int]] = []
    for k in range(len(ids) - int(sizes.max())):
        others = np.flatnonzero((groups[k + 1:] != groups[k]) & (one_block | (block[k + 1:] != block[k]))) + k + 1
        if not len(others):
            continue
        equal = signatures[others] == signatures[k]
        # A pair that meets in several lists is handled in the first of them.
        here = (equal.sum(1) >= MATCHES) & (signatures[k][equal.argmax(1)] == posting)
        here &= 100 * np.minimum(lengths[others], lengths[k]) >= percent * np.maximum(lengths[others], lengths[k])
        others = others[here]
        if not len(others):
            continue
        both = _shared(values[offsets[k]:offsets[k + 1]], values[ranges(offsets[others], lengths[others])], lengths[others])
        others = others[100 * both >= percent * (lengths[k] + lengths[others] - both)]
        for other in others[np.unique(groups[others], return_index=True)[1]]:  # one link joins two groups
            found.append((int(ids[k]), int(ids[other])))
    return _link_batch(found)


def _shared(one: np.ndarray, members: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many values of each member set are in ``one`` (ascending)."""
    place = np.minimum(np.searchsorted(one, members), len(one) - 1)
    sums = np.append(0, np.cumsum(one[place] == members))
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                       pa.array([b for _, b in found], pa.int64())], ["a", "b"])


def _across_groups(lists: DataFrame, docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between groups that meet in posting lists.

    A list's largest group and its other documents are cut into blocks.  Every
    block of the others meets all blocks, each pair in a cell of its own; the
    largest group's blocks never meet each other."""
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = staged(lists.groupBy("posting", "component").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("posting").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"))
                   .where("n > 2 and n > most.n")
                   .select("posting", F.col("most.component").alias("main"),
                           F.ceil((F.col("n") - F.col("most.n")) / LIST_BLOCK).cast("int").alias("other_blocks"),
                           F.ceil(F.col("most.n") / LIST_BLOCK).cast("int").alias("main_blocks")), "unmerged")
    in_main, number = F.col("component") == F.col("main"), F.xxhash64("id")
    part = F.when(in_main, F.col("other_blocks") + F.pmod(number, F.col("main_blocks"))).otherwise(F.pmod(number, F.col("other_blocks")))
    met = F.when(in_main, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("main_blocks"))
    placed = (lists.join(sizes, "posting").withColumn("part", part.cast("int")).withColumn("met", F.explode(F.sequence(F.lit(0), met - 1)))
              .select("posting", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high"), "part", "id", "component"))
    cells = (placed.join(signed.select("id", "coordinates"), "id").join(docs, "id")
             .select("posting", "low", "high", "part", "id", "component", "coordinates", "text")
             .repartition(width, "posting", "low", "high").sortWithinPartitions("posting", "low", "high"))
    return staged(cells.mapInArrow(lambda it: _compare(it, size, percent), "a long, b long"), "links")


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare documents with the partner that precedes them in their block."""
    partner, partner_id, partner_group = np.zeros(0, np.uint64), None, None
    for batch in stretches(batches):
        values, offsets = shingle_sets(batch.column("text"), size)
        ids, leads = batch.column("id").to_numpy(), batch.column("partner").to_numpy()
        groups = batch.column("block").to_numpy()
        found: list[tuple[int, int]] = []
        at = 0
        while at < len(ids):
            if ids[at] == leads[at]:
                partner, partner_id, partner_group = values[offsets[at]:offsets[at + 1]].copy(), ids[at], groups[at]
                at += 1
                continue
            assert (partner_id, partner_group) == (leads[at], groups[at])
            stop = at
            while stop < len(ids) and leads[stop] == partner_id and groups[stop] == partner_group and ids[stop] != partner_id:
                stop += 1
            lengths = np.diff(offsets[at:stop + 1])
            both = _shared(partner, values[offsets[at]:offsets[stop]], lengths)
            union = len(partner) + lengths - both
            for k in np.flatnonzero(100 * both >= percent * union):
                found.append((int(partner_id), int(ids[at + k])))
            at = stop
        yield _link_batch(found)


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, purpose: str) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough.

    Every block of ``b`` documents travels with one copy of its ``a``."""
    members = pairs.select(F.col("b").alias("id"), F.col("a").alias("partner"),
                           F.pmod(F.xxhash64("b"), F.greatest(F.lit(1), F.ceil(F.col("partners") / BLOCK))).cast("int")
                           .alias("block"))
    wanted = members.unionByName(members.select(F.col("partner").alias("id"), "partner", "block").distinct())
    texts = wanted.join(docs, "id")
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (texts.select("id", "partner", "block", "text").repartition(width, "partner", "block")
            .sortWithinPartitions("partner", "block", F.col("id") != F.col("partner"), "id"))
    return staged(laid.mapInArrow(lambda it: _confirm(it, size, percent), "a long, b long"), purpose)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their distinct shingles (lower case) have a
    Jaccard similarity of at least ``percent``/100; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document.  A null
    or wordless text has no shingles and is linked with nothing.  Ids are
    unique; a row without an id is linked with nothing and kept.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    named = docs.where("id is not null and text is not null")
    signed = staged(docs.mapInArrow(
        lambda it: _sign(it, shingle_words),
        "id long, n_shingles long, sum_a long, sum_b long, coordinates array<long>"), "signatures")
    usable = signed.where("id is not null and n_shingles > 0")

    # Documents with equal shingle sets are one entry of the join.
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = staged(usable.groupBy(*same).agg(F.min("id").alias("entry")), "sets")
    postings = staged(usable.join(sets.select(F.col("entry").alias("id")), "id", "left_semi")
                      .select("id", F.explode("coordinates").alias("posting")), "postings")
    heads = staged(postings.groupBy("posting").agg(F.min_by("id", F.xxhash64("id", "posting")).alias("head"),
                                                   F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("posting", "head"), "heads")
    listed = staged(postings.join(heads, "posting"), "lists")

    pairs = staged(listed.where("id != head").select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct(), "pairs")
    links = _confirmed(_counted(pairs), named, shingle_words, percent, "links")
    groups = connected_components(links)

    # Skip every list whose documents are all in one group; merge the rest across groups.
    placed = staged(listed.join(groups.withColumnRenamed("node", "id"), "id", "left")
                    .select("posting", "id", F.coalesce("component", "id").alias("component")), "placed")
    more = _across_groups(placed, named, usable, shingle_words, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    entries = staged(sets.join(groups.withColumnRenamed("node", "entry"), "entry", "left")
                     .select(*same, F.coalesce("component", "entry").alias("component_id")), "entries")
    found = signed.select("id", *same).join(entries, same, "left")
    return found.select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def _counted(pairs: DataFrame) -> DataFrame:
    """Each pair with the number of partners that its ``a`` has."""
    pairs = staged(pairs, "pairs")
    counts = staged(pairs.groupBy("a").agg(F.count(F.lit(1)).alias("partners")), "partners")
    return pairs.join(counts, "a")


def near_duplicates_job(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicate_groups(spark.read.parquet(f"{location}/documents.parquet"), shingle_words=2)
