"""Queries without a fixed output, checked by round trips, brute force and
small scenarios."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwatch.plans import ingest_jobs, message_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.sources import topics


def test_written_messages_decode_back_to_the_same_updates(spark, sf001, scratch):
    written = message_jobs.write_topic_job(spark, sf001, output=f"{scratch}/out")
    records = written.select(F.col("topic"), F.lit(0).alias("partition"),
                             F.monotonically_increasing_id().alias("offset"), "key", "value",
                             F.lit(None).cast("timestamp").alias("timestamp"))
    again = {(r.external_id, r.last_updated, r.name, r.is_active) for r in topics.product_updates(records).collect()}
    original = {(r.external_id, r.last_updated, r.name, r.is_active)
                for r in topics.product_updates(Tables(spark, sf001).raw("topic_records")).collect()}
    assert again == original
    assert written.where(F.col("key").isNull()).count() == 0


def test_related_rows_cover_every_named_entity_once(spark, sf001):
    rows = ingest_jobs.upsert_related_job(spark, sf001)
    counts = {r.table: r.n for r in rows.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["brands"] == ingest_jobs.extract_brands_job(spark, sf001).count()
    assert counts["sellers"] == ingest_jobs.extract_sellers_job(spark, sf001).count()
    stored = {r.external_id: r.id for r in Tables(spark, sf001).live("categories").collect()}
    for r in rows.where(F.col("table") == "categories").collect():
        assert (r.external_id in stored) == (not r.is_new)
        if not r.is_new:
            assert r.id == stored[r.external_id]
    assert rows.select("table", "id").distinct().count() == rows.count()


def test_related_rows_point_to_saved_rows(spark, odd, scratch):
    rows = ingest_jobs.upsert_related_job(spark, odd, scratch).collect()
    ids = defaultdict(set)
    for r in rows:
        ids[r.table].add(r.id)
    products = {r.id for r in ingest_jobs.upsert_products_job(spark, odd).collect()}
    variants = {r.id for r in ingest_jobs.upsert_variants_job(spark, odd).collect()}
    assert len(ids) == 9
    for r in rows:
        assert r.product_id is None or r.product_id in products
        assert r.variant_id is None or r.variant_id in variants
        assert r.attribute_id is None or r.attribute_id in ids["attributes"]
        assert r.value_id is None or r.value_id in ids["attribute_values"]
    stored = {r.external_id: (r.id, r.name, r.logo_url) for r in Tables(spark, odd).all("brands").collect()}
    brands = [r for r in rows if r.table == "brands"]
    assert all((r.id, r.name, r.url) == stored[r.external_id] for r in brands if not r.is_new)
    assert {r.external_id for r in brands if r.is_new}.isdisjoint(stored) and any(not r.is_new for r in brands)


def test_distinct_user_estimate_is_within_five_percent(spark, data_root):
    from shelfwatch.plans import analytics_jobs

    for folder in ("sf0.01", "sf0.1", "odd"):
        location = f"{data_root}/{folder}"
        exact = analytics_jobs.favorite_stats_job(spark, location).first()
        est = analytics_jobs.favorite_stats_approx_job(spark, location).first()
        assert est.total_favorites == exact.total_favorites
        assert abs(est.users_with_favorites_est - exact.users_with_favorites) <= 0.05 * exact.users_with_favorites


def test_analysis_publishes_a_priority_message_per_trending_product(spark, sf001, scratch):
    from shelfwatch.plans import analytics_jobs

    rows = analytics_jobs.hourly_analysis_job(spark, sf001, output=f"{scratch}/run")
    trending = {r.external_id for r in rows.where(F.col("kind") == "trending").collect()}
    published = spark.read.parquet(f"{scratch}/run/product-priorities")
    decoded = topics.priority_updates(published.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.lit(None).cast("timestamp").alias("timestamp")))
    assert {(r.external_id, r.priority) for r in decoded.collect()} == {(e, 8) for e in trending}
