"""Change detection and merges: Spark results against a plain-Python replay."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from shelfwatch.plans import ingest_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.sources import payloads


def _python_history(docs, stored):
    """Walk each variant's fetches in (fetched_at, seq) order from its stored values."""
    prev = {(r.product_external_id, r.variant_external_id): (float(r.price), float(r.stock_count)) for r in stored}
    out = set()
    for d in sorted(docs, key=lambda d: (d.fetched_at, d.seq)):
        last = {}
        for v in d.variants:
            last[v.id] = v
        for vid, v in last.items():
            key = (d.external_id, vid)
            price, stock = float(v.price), float(v.stock_count)
            if key in prev:
                p0, s0 = prev[key]
                if price != p0:
                    pct = 0.0 if p0 == 0 else ((price - p0) / p0) * 100
                    out.add(("price", d.external_id, vid, d.seq, p0, price, round(pct, 9)))
                if stock != s0:
                    out.add(("stock", d.external_id, vid, d.seq, s0, stock, stock - s0))
            prev[key] = (price, stock)
    return out


def test_next_crawl_changes_are_the_first_step_of_the_replay(spark, sf001):
    hist = ingest_jobs.change_history_job(spark, sf001)
    firsts = (payloads.product_documents(Tables(spark, sf001).raw("product_pages"))
              .groupBy("external_id").agg(F.min(F.struct("fetched_at", "seq")).alias("f"))
              .select(F.col("external_id").alias("product_external_id"), F.col("f.seq").alias("seq")))
    first_prices = hist.where(F.col("kind") == "price").join(firsts, ["product_external_id", "seq"])
    got = {(r.product_external_id, r.variant_external_id, r.new_price)
           for r in ingest_jobs.price_changes_job(spark, sf001).collect()}
    want = {(r.product_external_id, r.variant_external_id, r.new_value) for r in first_prices.collect()}
    assert got == want


def test_upserts_are_stable_and_complete(spark, sf001):
    a = {r.external_id: r for r in ingest_jobs.upsert_products_job(spark, sf001).collect()}
    b = {r.external_id: r.id for r in ingest_jobs.upsert_products_job(spark, sf001).collect()}
    assert {k: r.id for k, r in a.items()} == b
    t = Tables(spark, sf001)
    deleted = {r.external_id for r in t.all("products").where(F.col("deleted_at").isNotNull()).collect()}
    live = {r.external_id: r.id for r in t.live("products").collect()}
    assert not deleted & set(a)
    assert set(live) <= set(a)
    assert all(a[k].id == i and not a[k].is_new for k, i in live.items())
    assert len({r.id for r in a.values()}) == len(a)
    variants = ingest_jobs.upsert_variants_job(spark, sf001)
    assert variants.count() == variants.select("product_external_id", "external_id").distinct().count()


def test_categories_merge_resolves_parents(spark, sf001):
    cats = {r.external_id: r for r in ingest_jobs.upsert_categories_job(spark, sf001).collect()}
    for r in cats.values():
        if r.parent_external_id in cats:
            assert r.parent_id == cats[r.parent_external_id].id
        else:
            assert r.parent_id is None
    tree = payloads.parse_categories(Tables(spark, sf001).raw("catalog_pages")).collect()
    latest = {}
    for r in sorted(tree, key=lambda r: (r.fetched_at, r.seq, r.position)):
        latest[r.external_id] = r
    for ext, r in latest.items():
        assert cats[ext].name == r.name and cats[ext].level == r.level and cats[ext].is_active


def test_a_repeated_derived_id_fails_the_job(spark):
    import pytest

    from shelfwatch.sources.tables import assert_unique

    ok = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert assert_unique(ok, "id").count() == 2
    with pytest.raises(Exception, match="duplicate id"):
        assert_unique(spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, v string"), "id").collect()


def test_publishing_never_replaces_what_is_there(spark, scratch):
    from shelfwatch.sources.tables import latest_version, publish

    root = f"{scratch}/table"
    first = publish(spark.createDataFrame([(1,)], "id bigint"), root)
    second = publish(spark.createDataFrame([(2,)], "id bigint"), root)
    assert first.endswith("version=000000000001") and second.endswith("version=000000000002")
    assert [r.id for r in spark.read.parquet(first).collect()] == [1]
    assert latest_version(spark, root) == second
