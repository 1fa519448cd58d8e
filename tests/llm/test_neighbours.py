"""The permutation index against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np

from shelfwatch.llm.neighbours import nearest_neighbours


def brute_force(ids, vectors, query, k=10):
    score = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    order = np.lexsort((ids, score))
    return ids[order[order != query]][:k]


def test_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 24))
    vectors = (centres[draw.integers(0, 40, 8000)] + 0.6 * draw.normal(size=(8000, 24))).astype(np.float32)
    vectors[3000:5000] = vectors[3000]  # one very common vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(10000, None), (10100, [0.0] * 24), (10200, [float("nan")] + [1.0] * 23), (10300, [None] + [1.0] * 23)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 8000, 100)) and all(len(f) == 10 for f in found.values())
    ids, exact = np.arange(8000), vectors.astype(np.float64)
    recall = np.mean([len(set(found[q]) & set(brute_force(ids, exact, q).tolist())) / 10 for q in found])
    assert recall >= 0.9


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<float>")
    found = [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(table, table).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_reading_everything_is_exact_and_odd_lengths_take_no_part(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(6000, 12)).astype(np.float32)
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)] + [(7000, [1.0] * 5, "short"), (7100, [], "none")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, pivots string")
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 500 = 0"), read_share=1, rerank_share=1).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, exact = np.arange(6000), vectors.astype(np.float64)
    assert found == {q: brute_force(ids, exact, q).tolist() for q in range(0, 6000, 500)}
