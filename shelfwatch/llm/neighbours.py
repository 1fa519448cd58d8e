"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order and posted in the
inverted files of the first few.  A query reads the files of its own nearest
pivots, ranks their vectors by the footrule distance between the two orders,
and computes true distances for the best-ranked share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged

# Pivots are a sample of the square root of the number of vectors, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 1024
# Nearest pivots in a vector's order, and inverted files that hold it.
ORDER, POSTINGS = 64, 3
# A query reads files with this share of all postings (and this many at least),
# and reranks this share of what it reads (at least RERANK_LEAST per block), unless the caller sets other shares.
READ_SHARE, READ_LEAST = 0.25, 5000
RERANK_SHARE, RERANK_LEAST = 0.15, 100
BLOCK = 1000


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    distance = (pivots ** 2).sum(1) - 2 * vectors.astype(np.float64) @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :ORDER]


def _post(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            order = _orders(_matrix(batch.column("vector")), pivots).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"),
                                              pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1], order.ravel())],
                                             ["vec_id", "vector", "pivots"])


def _places(orders: np.ndarray, n_pivots: int) -> np.ndarray:
    """The place of every pivot in each order; those outside it share the last place."""
    places = np.full((len(orders), n_pivots), orders.shape[1], np.int8)
    np.put_along_axis(places, orders, np.arange(orders.shape[1], dtype=np.int8)[None, :], 1)
    return places


def _search(batches: Iterator[pa.RecordBatch], n_pivots: int, k: int, rerank_share: float) -> Iterator[pa.RecordBatch]:
    """In each block of an inverted file, its vectors come first and the queries after them."""
    block, held, members = None, [], None
    for batch in batches:
        name = np.stack([batch.column(c).to_numpy() for c in ("pivot", "block")])
        query = batch.column("query").to_numpy(zero_copy_only=False)
        changes = (name[:, 1:] != name[:, :-1]).any(0) | (query[1:] != query[:-1])
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b == a:
                continue
            part = batch.slice(a, b - a)
            if block != tuple(name[:, a]):
                block, held, members = tuple(name[:, a]), [], None
            ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("vector")).astype(np.float64)
            places = _places(_matrix(part.column("pivots")), n_pivots)
            if not query[a]:
                held.append((ids, vectors, places))
                continue
            if members is None:
                if not held:
                    continue
                members = tuple(np.concatenate(x) for x in zip(*held))
            out = [_nearest(i, v, p, members, k, rerank_share) for i, v, p in zip(ids, vectors, places)]
            sizes = [len(found) for found, _ in out]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([f for f, _ in out])),
                                              pa.array(np.concatenate([s for _, s in out]))], ["query_id", "vec_id", "score"])


def _nearest(query: int, vector: np.ndarray, places: np.ndarray, members: tuple, k: int,
             rerank_share: float) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors, orders = members
    footrule = np.abs(orders - places).sum(1, dtype=np.int32)
    ranked = np.lexsort((ids, footrule))[:max(RERANK_LEAST, int(len(ids) * rerank_share)) + 1]
    ranked = ranked[ids[ranked] != query]
    score = np.sqrt(((vectors[ranked] - vector) ** 2).sum(1))
    best = np.lexsort((ids[ranked], score))[:k]
    return ids[ranked[best]], score[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", read_share: float = READ_SHARE, rerank_share: float = RERANK_SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the ids, among ``vectors``, to search for; a query is no
    candidate of its own.  The score is the Euclidean distance in double
    precision; ties go to the smaller id.  Vectors that are null, zero or hold
    a null or non-finite component take no part, as candidates or queries, nor
    do those whose length isn't the commonest (of equally common ones, the
    longest).  A repeated id is one candidate for each of its different vectors'
    distances.  With both shares at 1 every candidate is read and measured, and
    the result is exact.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    commonest = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if commonest is None:
        return empty
    count, usable = commonest["n"], usable.where(F.size("vector") == commonest["length"])
    n_pivots = min(MOST_PIVOTS, max(FEWEST_PIVOTS, int(count ** 0.5)))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * n_pivots).toArrow()
    pivots = _matrix(sample.column("vector").combine_chunks()).astype(np.float64)
    pivots = pivots[np.sort(np.unique(pivots, axis=0, return_index=True)[1])][:n_pivots]
    kind = usable.schema["vector"].dataType.simpleString()
    posted = staged(usable.mapInArrow(lambda it: _post(it, pivots), f"vec_id long, vector {kind}, pivots array<int>"), "permutations")
    sizes = {r["pivot"]: r["n"] for r in posted.select(F.explode(F.slice("pivots", 1, POSTINGS)).alias("pivot"))
             .groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per pivot
    n = F.array(*(F.lit(sizes.get(p, 0)) for p in range(len(pivots))))
    blocks = lambda pivot: F.ceil(n[pivot] / BLOCK).cast("int")
    filed = posted.withColumn("pivot", F.explode(F.slice("pivots", 1, POSTINGS))) \
        .select("pivot", F.pmod(F.xxhash64("vec_id"), F.greatest(blocks(F.col("pivot")), F.lit(1))).cast("int").alias("block"),
                F.lit(False).alias("query"), "vec_id", "vector", "pivots")

    wanted = posted.join(queries.select(F.col(id_column).cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    to_read = max(READ_LEAST, int(read_share * POSTINGS * count))
    asked = wanted.mapInArrow(_file_chooser(pivots, sizes, to_read), f"vec_id long, vector {kind}, pivots array<int>, files array<int>")
    asked = asked.withColumn("pivot", F.explode("files")).where(blocks(F.col("pivot")) > 0) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks(F.col("pivot")) - 1))) \
        .select("pivot", "block", F.lit(True).alias("query"), "vec_id", "vector", "pivots")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = filed.unionByName(asked).repartition(width, "pivot", "block").sortWithinPartitions("pivot", "block", "query")
    found = laid.mapInArrow(lambda it: _search(it, len(pivots), k, rerank_share), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _file_chooser(pivots: np.ndarray, sizes: dict[int, int], to_read: int):
    """Gives each query the inverted files of its nearest pivots, until they hold enough postings."""
    held = np.array([sizes.get(p, 0) for p in range(len(pivots))])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector")).astype(np.float64)
                order = np.argsort((pivots ** 2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")
                read = np.cumsum(held[order], 1) - held[order] < to_read
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([o[r] for o, r in zip(order, read)], pa.list_(pa.int32()))],
                                                 ["vec_id", "vector", "pivots", "files"])

    return choose


def neighbours_job(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
