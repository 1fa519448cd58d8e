"""The catalog as other tools want it: one flat row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import normalize
from shelfwatch.operators.category_tree import ancestors
from shelfwatch.operators.related import with_stored


def category_paths(categories: DataFrame) -> DataFrame:
    """``(id, external_id, category_path)``: names from the top category down."""
    names = categories.select(F.col("id").alias("ancestor_id"), "name")
    steps = ancestors(categories).join(names, "ancestor_id").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("distance", "name")), asc=False).alias("_steps"))
    return categories.select("id", "external_id").join(steps, "id").select("id", "external_id", F.transform("_steps", lambda s: s["name"]).alias("category_path"))


def _all_names(named: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Names by external id: of every stored row, and of those that only documents name."""
    absent = with_stored(named.select("external_id", "name"), stored).where("_sid is null")
    both = stored.select("external_id", "name").unionByName(absent.select("external_id", "name"))
    return both.select(F.col("external_id").alias(f"_{name}"), F.col("name").alias(f"{name}_name"))


def catalog_export(docs: DataFrame, products: DataFrame, variants: DataFrame, categories: DataFrame, brands: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every product with its brand, seller, category path, main image and
    lowest price in stock.

    ``products``, ``brands`` and ``sellers`` are the stored rows, deleted ones
    included; ``variants`` and ``categories`` are merged with the crawls.  The
    latest fetch decides what a product refers to, else its stored ids do."""
    image = F.get(F.filter("images", lambda i: i["is_main"]), F.lit(0))["url"]
    latest = docs.select("external_id", "fetched_at", "seq", F.struct(
        "name", F.col("is_in_stock").alias("is_active"), F.col("brand_external_id").alias("brand"), F.col("seller_external_id").alias("seller"),
        F.col("category_external_id").alias("category"), image.alias("image_url")).alias("_d"))
    latest = latest.groupBy("external_id").agg(F.max_by("_d", F.struct("fetched_at", "seq")).alias("_d"))

    refs = products.select("external_id", "deleted_at", F.col("name").alias("_sname"), F.col("is_active").alias("_sactive"), "brand_id", "seller_id", "category_id")
    for name, rows in (("brand", brands), ("seller", sellers), ("category", categories)):
        refs = refs.join(rows.select(F.col("id").alias(f"{name}_id"), F.col("external_id").alias(f"_s{name}")), f"{name}_id", "left")
    fetched = F.col("_d").isNotNull()
    rows = refs.join(latest, "external_id", "full_outer").where("deleted_at is null").select(
        "external_id", *[F.when(fetched, F.col("_d")[c]).otherwise(F.col(s)).alias(a) for c, s, a in (
            ("name", "_sname", "name"), ("is_active", "_sactive", "is_active"), ("brand", "_sbrand", "_brand"),
            ("seller", "_sseller", "_seller"), ("category", "_scategory", "_category"))], "_d.image_url")

    stubs = normalize.extract_category_refs(docs).join(categories.select("external_id"), "external_id", "left_anti")
    paths = category_paths(categories).select("external_id", "category_path").unionByName(stubs.select("external_id", F.array("name").alias("category_path")))
    stocked = variants.where("is_active").groupBy(F.col("product_external_id").alias("external_id")).agg(
        F.count(F.lit(1)).alias("variants_in_stock"), F.min("price").alias("lowest_price"))
    return (rows.join(_all_names(normalize.extract_brands(docs), brands, "brand"), "_brand", "left")
            .join(_all_names(normalize.extract_sellers(docs), sellers, "seller"), "_seller", "left")
            .join(paths.withColumnRenamed("external_id", "_category"), "_category", "left").join(stocked, "external_id", "left")
            .select("external_id", "name", "is_active", "brand_name", "seller_name",
                    F.coalesce("category_path", F.array().cast("array<string>")).alias("category_path"), "image_url",
                    F.coalesce("variants_in_stock", F.lit(0).cast("bigint")).alias("variants_in_stock"), "lowest_price"))
