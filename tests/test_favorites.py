"""Returns to stock, against a plain replay of the stored fetches."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shelfwatch.operators.category_tree import ancestors
from shelfwatch.plans.context import Tables
from shelfwatch.plans.favorite_jobs import back_in_stock_job
from shelfwatch.sources.payloads import product_documents


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returns_match_a_plain_replay(spark, data_root, folder, scratch):
    t = Tables(spark, f"{data_root}/{folder}")
    fetches = defaultdict(list)
    for r in product_documents(t.raw("product_pages")).select("external_id", "fetched_at", "seq", "is_in_stock").collect():
        fetches[r.external_id].append((r.fetched_at, r.seq, r.is_in_stock))
    followers = defaultdict(set)
    for r in t.live("user_favorites").where("user_id is not null").collect():
        followers[r.product_id].add(r.user_id)
    expected = set()
    for p in t.live("products").collect():
        stocked, out_since = p.is_active is not False, None
        for at, seq, now in sorted(fetches[p.external_id]):
            if stocked and not now:
                out_since = at
            if now and not stocked:
                expected |= {(seq, user, p.id, at, out_since) for user in followers[p.id]}
            stocked = now
    found = [tuple(r) for r in back_in_stock_job(spark, t.location, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
    inbox = spark.read.parquet(f"{scratch}/notifications/*")
    assert inbox.count() == t.all("notifications").count() + len(found)
    assert inbox.where("message like 'Back in stock: %' and not is_read").count() == len(found)


def test_ancestors_of_looping_and_deep_categories(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 7, 7: 6, 8: 7, 9: 99}
    tree = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    expected = set()
    for start in parents:
        node, distance, seen = start, 0, set()
        while node in parents and node not in seen:
            expected.add((start, node, distance))
            seen.add(node)
            node, distance = parents[node], distance + 1
    assert {tuple(r) for r in ancestors(tree).collect()} == expected
