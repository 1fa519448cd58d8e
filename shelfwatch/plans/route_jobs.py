"""Jobs that answer the logged read requests, and a report of rejected inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.ranking import quantile_bucket
from shelfwatch.operators import catalog, routes
from shelfwatch.plans.context import Tables
from shelfwatch.sources import payloads, requests, topics


def notification_page_requests_job(spark: SparkSession, location: str) -> DataFrame:
    """Each logged inbox-list request answered against the stored inbox:
    its page of the user's live notifications, newest first, with the total."""
    t = Tables(spark, location)
    params = routes.notification_page_params(requests.requests_of(t.raw("api_requests"), "list_notifications"))
    return routes.notification_pages(params, routes.newest_first_positions(t.live("notifications")))


def price_history_requests_job(spark: SparkSession, location: str) -> DataFrame:
    """Each logged price-history request answered: every live change of the
    product, newest first.  Requests with an invalid id get no rows."""
    t = Tables(spark, location)
    asked = routes.history_requests(requests.requests_of(t.raw("api_requests"), "price_history"))
    history = catalog.price_history(t.live("price_histories"))
    return asked.where(F.col("product_id").isNotNull()).join(history, "product_id").select(
        "request_id", "product_id", "position", "id", "created_at", "variant_id", "previous_price", "new_price",
        "change_percent")


def product_list_requests_job(spark: SparkSession, location: str, buckets: int = 64) -> DataFrame:
    """Each logged product-list request answered against the live products:
    its page by id under its filters, with the filtered total.  Requests with
    a non-integer category or brand get no rows."""
    t = Tables(spark, location)
    params = routes.product_list_params(requests.requests_of(t.raw("api_requests"), "list_products"))
    products = t.live("products")
    patterns = sorted(r.pattern for r in params.where(F.col("status") == "ok").select("pattern").distinct()
                      .collect())
    empty = ("request_id STRING, page BIGINT, limit BIGINT, position INT, id BIGINT, external_id STRING, "
             "name STRING, is_active BOOLEAN, category_id BIGINT, brand_id BIGINT, total BIGINT")
    if not patterns:
        return spark.createDataFrame([], empty)
    return routes.product_pages(params, products, patterns, quantile_bucket(products, "id", buckets))


def quarantine_report_job(spark: SparkSession, location: str) -> DataFrame:
    """Rejected inputs by source and reason, with when they were first and last seen."""
    t = Tables(spark, location)
    catalog_pages = t.raw("catalog_pages")
    parts = [
        payloads.rejected_product_pages(t.raw("product_pages")).select(
            F.lit("product_pages").alias("source"), "reason", F.col("fetched_at").alias("seen_at")),
        payloads.rejected_category_trees(catalog_pages).select(
            F.lit("category_trees").alias("source"), "reason", F.col("fetched_at").alias("seen_at")),
        payloads.rejected_listings(catalog_pages).select(
            F.lit("listings").alias("source"), "reason", F.col("fetched_at").alias("seen_at")),
        topics.rejected_messages(t.raw("topic_records")).select(
            F.col("topic").alias("source"), F.lit("malformed").alias("reason"), F.col("timestamp").alias("seen_at")),
        requests.rejected_requests(t.raw("api_requests")).select(
            F.lit("api_requests").alias("source"), F.lit("malformed_body").alias("reason"),
            F.col("received_at").alias("seen_at")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
