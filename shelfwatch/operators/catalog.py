"""Catalog and history queries over the live stored tables.

Where a route served one key per request, these take a table of keys (or all
keys at once), so a whole day of lookups is one distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import page_bounds
from shelfwatch.functions.ranking import positions_within

HOUR_MICROS = 3_600_000_000


def list_categories(categories: DataFrame) -> DataFrame:
    """All live categories, flat, inactive and stub ones included."""
    return categories.select("id", "external_id", "name", "description", "parent_id", "parent_external_id",
                             "level", "is_active", "created_at", "updated_at")


def lookup_categories(categories: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Each requested external id with its live category, or ``found = false``."""
    cats = categories.select(F.col("external_id").alias("requested_id"), "id", "name", "level",
                             F.lit(True).alias("_hit"))
    return requested_ids.select("requested_id").distinct().join(cats, "requested_id", "left").select(
        "requested_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), "id", "name", "level")


def list_products(products: DataFrame, category: int | None = None, brand: int | None = None,
                  active: str | None = None, page: int | None = 1, limit: int | None = 20) -> DataFrame:
    """One page of live products by id, with the filtered total.

    Filters left as None (or an empty ``active``) are skipped.  ``active`` of
    ``"true"`` keeps active products; any other text keeps inactive ones.
    The page is a distributed top-k (``offset + limit`` rows per partition),
    and the total is a scalar subquery over one partial aggregate.
    """
    page, limit, offset = page_bounds(page, limit)
    rows = products
    if category is not None:
        rows = rows.where(F.col("category_id") == F.lit(category))
    if brand is not None:
        rows = rows.where(F.col("brand_id") == F.lit(brand))
    if active:
        rows = rows.where(F.col("is_active") == F.lit(active == "true"))
    rows = rows.select("id", "external_id", "name", "is_active", "category_id", "brand_id")
    total = rows.agg(F.count(F.lit(1))).scalar()
    page_rows = rows.orderBy("id").offset(offset).limit(limit)
    numbered = page_rows.withColumn("position", F.row_number().over(Window.orderBy("id")).cast("int"))
    return numbered.select("position", "id", "external_id", "name", "is_active", "category_id", "brand_id",
                           total.alias("total"))


def product_details(products: DataFrame, categories: DataFrame, variants: DataFrame) -> DataFrame:
    """Each live product with its live category and live variants, one level deep.

    Variants are gathered per product before the join, so the join never
    multiplies product rows.
    """
    per_product = variants.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
        "id", "external_id", "price", "stock_count"))).alias("variants"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("external_id").alias("category_external_id"),
                             F.col("name").alias("category_name"))
    out = (products.select("id", "external_id", "name", "brand_id", "seller_id", "category_id")
           .join(cats, "category_id", "left")
           .join(per_product.withColumnRenamed("product_id", "id"), "id", "left"))
    empty = F.array().cast("array<struct<id:bigint,external_id:string,price:double,stock_count:bigint>>")
    return out.select("id", "external_id", "name", "brand_id", "seller_id", "category_external_id",
                      "category_name", F.coalesce(F.col("variants"), empty).alias("variants"))


def _history(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """Every row with its newest-first position within its product.

    The hour of ``created_at`` splits a busy product's rows across tasks; the
    positions stay exact (see ``positions_within``).
    """
    # Newest first with unknown times last: the bucket must grow along that order.
    bucket = F.coalesce(-F.floor(F.unix_micros("created_at") / F.lit(HOUR_MICROS)), F.lit(1 << 62))
    ranked = positions_within(rows, ["product_id"], bucket,
                              [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("product_id", "id", "created_at", "variant_id", *value_cols, F.col("position").cast("int").alias("position"))


def price_history(price_histories: DataFrame) -> DataFrame:
    return _history(price_histories, ["previous_price", "new_price", "change_percent"])


def stock_history(stock_histories: DataFrame) -> DataFrame:
    return _history(stock_histories, ["previous_stock", "new_stock", "change_quantity"])
