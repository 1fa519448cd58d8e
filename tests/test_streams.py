"""Streaming jobs give the batch result whatever the batch split, and resume
after a restart."""

from __future__ import annotations

import random

import pandas as pd

from shelfwatch.plans import ingest_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.schemas import TABLE_SCHEMAS
from shelfwatch.streaming import ingest as ingest_stream


def _split_copy(spark, sf001, scratch, name, order, parts):
    """Copy one table into ``parts`` files, ordered, as a folder of tables."""
    df = Tables(spark, sf001).raw(name).orderBy(*order).coalesce(1)
    rows = df.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(
            f"{scratch}/{name}.parquet/part={i:03d}")
    return scratch


def test_ingest_stream_equals_batch_and_adds_nothing_twice(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split_copy(spark, sf001, src, "product_pages", ["fetched_at", "seq"], 3)
    for name in ("products", "variants", "categories", "brands", "sellers"):
        Tables(spark, sf001).raw(name).write.parquet(f"{src}/{name}.parquet")
    work = f"{scratch}/w"
    got = ingest_stream.product_ingest(spark, src, work=work, max_files=1)
    rows = {tuple(r) for r in got.collect()}
    want = {tuple(r) for r in ingest_jobs.change_history_job(spark, sf001).collect()}
    assert rows == want
    replay = ingest_stream.product_ingest(spark, src, work=work, checkpoint=f"{scratch}/again", max_files=1)
    assert replay.count() == len(rows)


def _busy_product(spark, folder, updates, users):
    """Tables made up for the test: one product whose price halved, saved by
    ``users`` users, with an update every hour."""
    rows = {
        "products": "SELECT 1L AS id, 'p1' AS external_id, 'Lamp' AS name",
        "variants": "SELECT 5L AS id, 'v5' AS external_id, 1L AS product_id",
        "price_histories": "SELECT 9L AS id, timestamp'2025-05-31' AS created_at, 1L AS product_id, 5L AS variant_id, -50D AS change_percent",
        "user_favorites": f"SELECT id, id AS user_id, 1L AS product_id FROM range({users})",
        "users": f"SELECT id, concat(id, '@example.com') AS email FROM range({users})",
        "api_requests": "SELECT 'r' AS request_id, timestamp'2025-06-01' AS received_at, 'GET' AS method, '/' AS path",
        "topic_records": f"""SELECT 'product-updates' AS topic, 0 AS partition, id AS offset, timestamp'2025-06-01' AS timestamp, concat(
            '{{"external_id":"p1","last_updated":"', date_format(timestamp_seconds(1748736000 + 3600 * id), "yyyy-MM-dd'T'HH:mm:ss'Z'"), '"}}') AS value
            FROM range({updates})""",
    }
    for name, query in rows.items():
        empty = spark.createDataFrame([], TABLE_SCHEMAS[name])
        filled = empty.unionByName(spark.sql(query), allowMissingColumns=True)
        filled.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _stored_rows(spark, folder):
    return spark.read.option("recursiveFileLookup", "true").parquet(folder).count()


def _fired_one_by_one(rows, stamps, cooldown):
    """The firings of one call, as (update, user) with their alert, judged update by update."""
    fired = set()
    for u in sorted((r for r in rows if r["source"] is None), key=lambda r: (r["offset"], r["partition"])):
        group = (u["product_id"], u["part"])
        for a in rows:
            if a["source"] and (a["product_id"], a["part"], a["taken"]) == (*group, u["taken"]):
                stamp = stamps.get((*group, a["user_id"]))
                if stamp is None or u["time"] - stamp > cooldown:
                    stamps[(*group, a["user_id"])] = u["time"]
                    fired.add((u["offset"], u["partition"], u["time"], *group, a["user_id"], a["source_id"]))
    return fired
