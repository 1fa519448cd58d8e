"""What users who saved a product want to know: its price since then, and when
it is back in stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import percent_change
from shelfwatch.functions.ranking import hour_of, last_before


def prices_at(times: DataFrame, price_histories: DataFrame) -> DataFrame:
    """The logged price of each (variant_id, at) of ``times``: the new price of
    the last change up to that time, else the previous price of the first
    later one; null when the variant has no complete change."""
    log = price_histories.where("variant_id is not null and created_at is not null and previous_price is not null and new_price is not null")
    changes = log.select("variant_id", F.col("created_at").alias("at"), F.lit(0).alias("_asks"), "id", "new_price")
    asks = times.select("variant_id", "at", F.lit(1).alias("_asks"), F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("double").alias("new_price"))
    known = last_before(changes.unionByName(asks), ["variant_id"], hour_of("at"), ["at", "_asks", "id"], F.col("new_price"), "logged")
    first = log.groupBy("variant_id").agg(F.min_by("previous_price", F.struct("created_at", "id")).alias("_first"))
    return known.where("_asks = 1").join(first, "variant_id", "left").select("variant_id", "at", F.coalesce("logged", "_first").alias("price"))


def user_watchlist(favorites: DataFrame, users: DataFrame, products: DataFrame, variants: DataFrame, price_histories: DataFrame) -> DataFrame:
    """Each user's saved products with their lowest price now and when saved.

    Old prices are looked up once per product and time, however many users
    saved the product then."""
    saved = favorites.groupBy("user_id", "product_id").agg(F.min("created_at").alias("saved_at"))
    saved = saved.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    saved = saved.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
    now = variants.groupBy("product_id").agg(F.min("price").alias("price_now"), F.max(F.coalesce(F.col("stock_count") > 0, F.lit(False))).alias("_stocked"))
    stored = variants.select("product_id", F.col("id").alias("variant_id"), F.col("price").alias("_stored"))
    asked = saved.where("saved_at is not null").select("product_id", F.col("saved_at").alias("at")).distinct().join(stored, "product_id")
    then = asked.join(prices_at(asked, price_histories), ["variant_id", "at"], "left").groupBy("product_id", F.col("at").alias("saved_at")).agg(
        F.min(F.coalesce("price", "_stored")).alias("price_then"))
    return saved.join(now, "product_id", "left").join(then, ["product_id", "saved_at"], "left").select(
        "user_id", "product_id", "product_name", "saved_at", F.coalesce("_stocked", F.lit(False)).alias("in_stock"), "price_now", "price_then",
        F.when(F.col("price_now").isNotNull(), percent_change("price_then", "price_now")).alias("change_percent"))


def returns_to_stock(docs: DataFrame, products: DataFrame) -> DataFrame:
    """The fetches that find a stored product in stock after one that did not,
    with the time of the first fetch that missed it (``out_since``; null when
    the stored product was out already)."""
    stored = products.select("external_id", F.col("id").alias("product_id"), F.coalesce("is_active", F.lit(True)).alias("_stored"))
    fetches = docs.select("external_id", "seq", "fetched_at", "is_in_stock").join(stored, "external_id")
    order = ["fetched_at", "seq"]
    fetches = last_before(fetches, ["product_id"], hour_of("fetched_at"), order, F.col("is_in_stock"), "_before")
    turns = fetches.where(F.col("is_in_stock") != F.coalesce("_before", "_stored"))
    turns = last_before(turns, ["product_id"], hour_of("fetched_at"), order, F.col("fetched_at"), "out_since")
    return turns.where("is_in_stock").select("seq", "product_id", F.col("fetched_at").alias("back_at"), "out_since")


def back_in_stock(docs: DataFrame, products: DataFrame, favorites: DataFrame) -> DataFrame:
    """One row per return to stock and user who saved the product."""
    followers = favorites.where("user_id is not null").select("user_id", "product_id").distinct()
    return returns_to_stock(docs, products).join(followers, "product_id").select("seq", "user_id", "product_id", "back_at", "out_since")
