"""The crawl ingest stream: fetched product documents in, catalog and change
history out.

Per micro-batch: decode the documents (rejected ones go to a quarantine and
the rest go on), skip fetches already ingested, diff against the current
variants, append the price and stock changes, write the merged products and
variants as the next table version, save the related rows, and only then
publish one product-update message per saved document.  Every output of a
batch is written to a folder named for the batch, so a replayed batch
rewrites its own output, and the checkpoint makes a restart resume after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import changes
from shelfwatch.operators.related import related_rows
from shelfwatch.plans.context import Tables
from shelfwatch.plans.ingest_jobs import product_references
from shelfwatch.schemas import PRODUCT_UPDATES, TABLE_SCHEMAS
from shelfwatch.session import fresh_dir
from shelfwatch.sources import payloads, topics
from shelfwatch.sources.tables import (
    path_exists,
    stream_source_path,
    table_path,
    version_path,
    write_version,
)
from shelfwatch.streaming.runner import numbering_offset, run_available

HISTORY_COLUMNS = ("kind STRING, product_external_id STRING, variant_external_id STRING, seq BIGINT, "
                   "fetched_at TIMESTAMP, previous_value DOUBLE, new_value DOUBLE, change DOUBLE")

_PAIR_COLUMNS = ["product_external_id", "variant_external_id", "variant_id", "price", "original_price",
                 "discount_rate", "stock_count", "is_active", "available", "max_months", "bank_options"]


def product_ingest(spark: SparkSession, location: str, work: str | None = None,
                   max_files: int | None = None, topic_options: dict | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Run the ingest stream over ``product_pages`` and return the history rows
    appended to ``work`` so far.

    Table versions are numbered on from the versions already in ``work``
    (``numbering_offset``): batch ``n`` reads version ``start + n`` and writes
    ``start + n + 1``, so a retried batch reads and rewrites exactly what it
    did the first time, and a later run with a fresh ``checkpoint`` continues
    from the state; fetches already ingested add nothing.
    """
    work = work or fresh_dir(spark, "product_ingest")
    t = Tables(spark, location)
    first_products = t.all("products")
    first_pairs = changes.stored_pairs(t.live("products"), t.live("variants")).select(*_PAIR_COLUMNS)
    checkpoint = checkpoint or f"{work}/checkpoint"
    start = numbering_offset(spark, work, checkpoint, [f"{work}/products", f"{work}/history"])

    def state(name: str, version: int, initial: DataFrame) -> DataFrame:
        return spark.read.parquet(version_path(f"{work}/{name}", version)) if version else initial

    def process(batch: DataFrame, batch_id: int) -> None:
        base, out = start + batch_id, start + batch_id + 1
        products = state("products", base, first_products)
        pairs = state("variants", base, first_pairs)
        payloads.rejected_product_pages(batch).write.mode("overwrite").parquet(
            version_path(f"{work}/quarantine", out))
        docs = payloads.product_documents(batch)
        if base:
            seen = (spark.read.option("basePath", f"{work}/ingested").parquet(f"{work}/ingested/version=*")
                    .where(F.col("version") < out).select("seq"))
            docs = docs.join(seen, "seq", "left_anti")
        docs = docs.cache()
        changes.change_history(docs, pairs).drop("place").write.mode("overwrite").parquet(version_path(f"{work}/history", out))
        merged_products = changes.upsert_products(products, docs)
        related = related_rows(docs, t.all("brands"), t.all("sellers"), t.live("categories"), merged_products, pairs)
        related.write.mode("overwrite").parquet(version_path(f"{work}/related", out))
        related = spark.read.parquet(version_path(f"{work}/related", out))
        with_refs = product_references(merged_products, products, docs, related)
        stored_products = with_refs.select(
            "id", "created_at", "updated_at", F.lit(None).cast("timestamp").alias("deleted_at"), "external_id",
            "name", "description", "url", "is_active", "category_id", "brand_id", "seller_id", "rating",
            "rating_count", "favorite_count", "comment_count", "last_updated")
        kept_deleted = products.where(F.col("deleted_at").isNotNull()).select(*stored_products.columns)
        write_version(stored_products.unionByName(kept_deleted), f"{work}/products", out)
        merged_pairs = changes.upsert_variants(pairs, docs).select(
            "product_external_id", F.col("external_id").alias("variant_external_id"),
            F.col("id").alias("variant_id"), *_PAIR_COLUMNS[3:])
        write_version(merged_pairs, f"{work}/variants", out)
        docs.select("seq").write.mode("overwrite").parquet(version_path(f"{work}/ingested", out))
        events = topics.encode_messages(changes.product_update_events(docs), "key",
                                        ["external_id", "name", "is_active", "last_updated"])
        if topic_options:
            topics.write_topic(events, PRODUCT_UPDATES, topic_options)
        else:
            events.withColumn("topic", F.lit(PRODUCT_UPDATES)).write.mode("overwrite").parquet(
                version_path(f"{work}/topics/{PRODUCT_UPDATES}", out))
        docs.unpersist()

    stream = (spark.readStream.schema(TABLE_SCHEMAS["product_pages"])
              .option("maxFilesPerTrigger", max_files or 1000)
              .parquet(stream_source_path(spark, table_path(location, "product_pages"))))
    run_available(stream, process, checkpoint)
    if not path_exists(spark, f"{work}/history"):
        return spark.createDataFrame([], HISTORY_COLUMNS)
    return (spark.read.schema(HISTORY_COLUMNS).option("basePath", f"{work}/history")
            .parquet(f"{work}/history/version=*").drop("version"))


def product_ingest_job(spark: SparkSession, location: str) -> DataFrame:
    return product_ingest(spark, location)
