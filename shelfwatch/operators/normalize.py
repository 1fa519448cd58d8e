"""Normalising accepted product documents into catalog rows.

Every function takes the accepted documents of ``product_documents`` (one row
per fetch) and flattens one part of them.  Arrays are exploded with their
0-based position so each output row has a stable key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import attribute_value_key, installment_terms


def extract_products(docs: DataFrame) -> DataFrame:
    """Product row of each fetch; ``is_active`` is the document's stock flag and
    ``last_updated`` the fetch time."""
    return docs.select(
        "seq", "external_id", "name", "description", "url", F.col("is_in_stock").alias("is_active"),
        "category_external_id", "brand_external_id", "seller_external_id", "rating", "rating_count",
        "favorite_count", "comment_count", F.col("fetched_at").alias("last_updated"))


def _first_named(docs: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """One row per distinct ``key``, fields taken from the lowest ``seq``.

    ``min_by`` is a partial aggregate, so a brand named by millions of
    documents is combined map-side before the shuffle.
    """
    picked = F.min_by(F.struct(*[F.col(src).alias(dst) for dst, src in fields.items()]), F.col("seq"))
    out = docs.groupBy(F.col(key).alias("external_id")).agg(picked.alias("_f"))
    return out.select("external_id", *[F.col("_f")[dst].alias(dst) for dst in fields])


def extract_brands(docs: DataFrame) -> DataFrame:
    out = _first_named(docs, "brand_external_id", {"name": "brand_name", "logo_url": "brand_logo_url"})
    return out.withColumn("is_active", F.lit(True))


def extract_sellers(docs: DataFrame) -> DataFrame:
    out = _first_named(docs, "seller_external_id", {"name": "seller_name", "rating": "seller_rating",
                                                    "positive_ratio": "positive_ratio"})
    return out.withColumn("is_active", F.lit(True))


def extract_category_refs(docs: DataFrame) -> DataFrame:
    """Stub categories: id and name only, level 0, no parent."""
    out = _first_named(docs, "category_external_id", {"name": "category_name"})
    return out.select("external_id", "name", F.lit(0).alias("level"),
                      F.lit(None).cast("string").alias("parent_external_id"), F.lit(True).alias("is_active"))


def extract_images(docs: DataFrame) -> DataFrame:
    rows = docs.select("seq", F.col("external_id").alias("product_external_id"),
                       F.posexplode("images").alias("position", "i"))
    return rows.select("seq", F.col("position").cast("int").alias("position"), "product_external_id",
                       F.col("i.id").alias("external_id"), F.col("i.url").alias("url"),
                       F.col("i.is_main").alias("is_main"))


def extract_videos(docs: DataFrame) -> DataFrame:
    rows = docs.select("seq", F.col("external_id").alias("product_external_id"),
                       F.posexplode("videos").alias("position", "v"))
    return rows.select("seq", F.col("position").cast("int").alias("position"), "product_external_id",
                       F.col("v.id").alias("external_id"), F.col("v.url").alias("url"))


def extract_variants(docs: DataFrame) -> DataFrame:
    """One row per variant element; installment terms come from the document."""
    rows = docs.select("seq", F.col("external_id").alias("product_external_id"), "installment_count",
                       F.posexplode("variants").alias("position", "v"))
    return rows.select(
        "seq", F.col("position").cast("int").alias("position"), "product_external_id",
        F.col("v.id").alias("external_id"), F.col("v.price").alias("price"),
        F.col("v.original_price").alias("original_price"), F.col("v.discount_rate").alias("discount_rate"),
        F.col("v.stock_count").alias("stock_count"), F.col("v.is_in_stock").alias("is_active"),
        *installment_terms("installment_count"))


def extract_product_attributes(docs: DataFrame) -> DataFrame:
    rows = docs.select("seq", F.col("external_id").alias("product_external_id"),
                       F.posexplode("attributes").alias("position", "a"))
    return rows.select(
        "seq", F.col("position").cast("int").alias("position"), "product_external_id",
        F.col("a.id").alias("attribute_external_id"), F.col("a.name").alias("name"), F.col("a.value").alias("value"),
        attribute_value_key(F.col("a.id"), F.col("a.value")).alias("value_key"))


def extract_variant_attribute_values(docs: DataFrame) -> DataFrame:
    """Variant-to-value links; the variant attribute's name is dropped, so the
    value is shared with a product attribute of the same key."""
    variants = docs.select("seq", F.col("external_id").alias("product_external_id"),
                           F.posexplode("variants").alias("variant_position", "v"))
    rows = variants.select("seq", "variant_position", "product_external_id",
                           F.col("v.id").alias("variant_external_id"),
                           F.posexplode("v.attributes").alias("attr_position", "a"))
    return rows.select(
        "seq", F.col("variant_position").cast("int").alias("variant_position"),
        F.col("attr_position").cast("int").alias("attr_position"), "product_external_id", "variant_external_id",
        F.col("a.id").alias("attribute_external_id"), F.col("a.value").alias("value"),
        attribute_value_key(F.col("a.id"), F.col("a.value")).alias("value_key"))


def attribute_values(docs: DataFrame) -> DataFrame:
    """The value dictionary: one row per value key from product and variant attributes."""
    product_side = extract_product_attributes(docs).select("value_key", "attribute_external_id", "value", "seq")
    variant_side = extract_variant_attribute_values(docs).select("value_key", "attribute_external_id", "value", "seq")
    both = product_side.unionByName(variant_side)
    first = F.min_by(F.struct("attribute_external_id", "value"), F.col("seq"))
    return both.groupBy("value_key").agg(first.alias("_v")).select(
        "value_key", F.col("_v.attribute_external_id").alias("attribute_external_id"), F.col("_v.value").alias("value"))


def unique_variants(variants):
    """A document's variants with a repeated id kept only at its last position."""
    size = F.size(variants)
    return F.filter(variants, lambda v, i: ~F.exists(F.slice(variants, i + 2, F.greatest(size, F.lit(1))),
                                                     lambda w: w["id"] == v["id"]))
