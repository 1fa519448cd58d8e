"""Jobs for the users who saved a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import favorites
from shelfwatch.plans.context import INPUT_END, Tables
from shelfwatch.session import fresh_dir
from shelfwatch.sources.payloads import product_documents
from shelfwatch.sources.tables import append_rows, hashed_id, publish


def user_watchlist_job(spark: SparkSession, location: str) -> DataFrame:
    """Every user's saved products with the price now, the price when saved, and the change."""
    t = Tables(spark, location)
    return favorites.user_watchlist(*[t.live(name) for name in ("user_favorites", "users", "products", "variants", "price_histories")])


def back_in_stock_job(spark: SparkSession, location: str, output: str | None = None, as_of=INPUT_END) -> DataFrame:
    """Who to tell that a saved product is back in stock.  With ``output`` each
    row also becomes an unread notification in a new version of the inbox."""
    t = Tables(spark, location)
    products = t.live("products")
    found = favorites.back_in_stock(product_documents(t.raw("product_pages")), products, t.live("user_favorites"))
    if not output:
        return found
    found = spark.read.parquet(publish(found, f"{output}/back_in_stock"))
    names = products.select(F.col("id").alias("product_id"), F.coalesce("name", F.lit("")).alias("name"))
    unread = found.join(names, "product_id").select(
        hashed_id("back_in_stock", "seq", "user_id").alias("id"), "user_id", "product_id",
        F.concat(F.lit("Back in stock: "), "name").alias("message"), F.lit(False).alias("is_read"), F.col("back_at").alias("delivered_at"))
    publish(append_rows(t.all("notifications"), unread, as_of), f"{output}/notifications")
    return found


def back_in_stock_run(spark: SparkSession, location: str) -> DataFrame:
    return back_in_stock_job(spark, location, fresh_dir(spark, "back_in_stock"))
