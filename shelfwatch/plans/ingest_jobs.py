"""Jobs that decode fetched responses, normalise them, detect changes and
merge them into the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import changes, export, normalize, related
from shelfwatch.plans.context import Tables
from shelfwatch.session import checkpointed, fresh_dir
from shelfwatch.schemas import PRODUCT_UPDATES
from shelfwatch.sources import payloads, topics
from shelfwatch.sources.tables import hashed_id, publish, publish_split


def _docs(t: Tables, dedupe: bool = True) -> DataFrame:
    """Accepted documents.  Copies of a fetch are identical, so jobs whose
    result is a min/max per key or a distinct set pass ``dedupe=False`` and
    save the shuffle that removes them."""
    return payloads.product_documents(t.raw("product_pages"), dedupe=dedupe)


def parse_products_job(spark: SparkSession, location: str) -> DataFrame:
    return payloads.parse_products(Tables(spark, location).raw("product_pages"))


def parse_categories_job(spark: SparkSession, location: str) -> DataFrame:
    return payloads.parse_categories(Tables(spark, location).raw("catalog_pages"))


def parse_listings_job(spark: SparkSession, location: str) -> DataFrame:
    return payloads.parse_listings(Tables(spark, location).raw("catalog_pages"))


def parse_products_run(spark: SparkSession, location: str) -> DataFrame:
    """Decoded product documents; rejected ones are set aside in a folder of their own."""
    decoded = payloads.decoded_products(Tables(spark, location).raw("product_pages"))
    return payloads.accepted_products(publish_split(decoded, fresh_dir(spark, "decoded/product_pages")))


def parse_categories_run(spark: SparkSession, location: str) -> DataFrame:
    """Decoded category trees; rejected responses are set aside in a folder of their own."""
    decoded = payloads.decoded_trees(Tables(spark, location).raw("catalog_pages"))
    return payloads.tree_rows(publish_split(decoded, fresh_dir(spark, "decoded/category_trees")))


def parse_listings_run(spark: SparkSession, location: str) -> DataFrame:
    """Decoded category listings; rejected responses are set aside in a folder of their own."""
    decoded = payloads.decoded_listings(Tables(spark, location).raw("catalog_pages"))
    return payloads.listing_rows(publish_split(decoded, fresh_dir(spark, "decoded/listings")))


def extract_products_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_products(_docs(Tables(spark, location)))


def extract_brands_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_brands(_docs(Tables(spark, location), dedupe=False))


def extract_sellers_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_sellers(_docs(Tables(spark, location), dedupe=False))


def extract_category_refs_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_category_refs(_docs(Tables(spark, location), dedupe=False))


def extract_images_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_images(_docs(Tables(spark, location)))


def extract_videos_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_videos(_docs(Tables(spark, location)))


def extract_variants_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_variants(_docs(Tables(spark, location)))


def extract_product_attributes_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_product_attributes(_docs(Tables(spark, location)))


def extract_variant_attribute_values_job(spark: SparkSession, location: str) -> DataFrame:
    return normalize.extract_variant_attribute_values(_docs(Tables(spark, location)))


def _stored(t: Tables) -> DataFrame:
    return changes.stored_pairs(t.live("products"), t.live("variants"))


def price_changes_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.price_changes(_docs(t, dedupe=False), _stored(t))


def stock_changes_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.stock_changes(_docs(t, dedupe=False), _stored(t))


def change_history_job(spark: SparkSession, location: str) -> DataFrame:
    """All changes of all crawls; copies of a fetch are dropped inside the
    replay window rather than by a separate shuffle."""
    t = Tables(spark, location)
    docs = payloads.product_documents(t.raw("product_pages"), dedupe=False)
    return changes.change_history(docs, _stored(t)).drop("place")


def upsert_products_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merged products; with ``output`` the merge is written as a new version
    there (the stored table being read is never overwritten) and read back."""
    t = Tables(spark, location)
    merged = changes.upsert_products(t.all("products"), _docs(t, dedupe=False))
    if output:
        return spark.read.parquet(publish(merged, f"{output}/products"))
    return merged


def upsert_products_run(spark: SparkSession, location: str) -> DataFrame:
    return upsert_products_job(spark, location, fresh_dir(spark, "upsert_products"))


def upsert_variants_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    t = Tables(spark, location)
    merged = changes.upsert_variants(_stored(t), _docs(t, dedupe=False))
    if output:
        return spark.read.parquet(publish(merged, f"{output}/variants"))
    return merged


def upsert_variants_run(spark: SparkSession, location: str) -> DataFrame:
    return upsert_variants_job(spark, location, fresh_dir(spark, "upsert_variants"))


def _tree_rows(t: Tables) -> DataFrame:
    return payloads.parse_categories(t.raw("catalog_pages"))


def upsert_categories_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    t = Tables(spark, location)
    merged = changes.upsert_categories(t.live("categories"), _tree_rows(t))
    if output:
        return spark.read.parquet(publish(merged, f"{output}/categories"))
    return merged


def upsert_categories_run(spark: SparkSession, location: str) -> DataFrame:
    return upsert_categories_job(spark, location, fresh_dir(spark, "upsert_categories"))


def category_sync_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Read fetched category trees, quarantine bad ones, merge the rest into
    the stored categories and write the merged table."""
    t = Tables(spark, location)
    decoded = payloads.decoded_trees(t.raw("catalog_pages"))
    if output:
        decoded = publish_split(decoded, f"{output}/decoded/category_trees")
    merged = changes.upsert_categories(t.live("categories"), payloads.tree_rows(decoded))
    if not output:
        return merged
    return spark.read.parquet(publish(merged, f"{output}/categories"))


def category_sync_run(spark: SparkSession, location: str) -> DataFrame:
    return category_sync_job(spark, location, fresh_dir(spark, "category_sync"))


def product_update_events_job(spark: SparkSession, location: str) -> DataFrame:
    return changes.product_update_events(_docs(Tables(spark, location)))


def product_update_events_run(spark: SparkSession, location: str) -> DataFrame:
    """Publish one message per saved product document and return the events."""
    events = product_update_events_job(spark, location)
    topics.write_topic(changes.product_update_value(events), PRODUCT_UPDATES, path=fresh_dir(spark, "product_updates"))
    return events


def upsert_related_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Brands, sellers, category stubs, media, attributes and links of all
    fetched products.  With ``output`` they are written there, split by table."""
    t = Tables(spark, location)
    # Nine outputs come from the same documents: parse them once.
    docs = checkpointed(_docs(t, dedupe=False).drop("description"))
    rows = related.related_rows(docs, t.all("brands"), t.all("sellers"), t.live("categories"), product_ids(t.all("products"), docs), _stored(t))
    if output:
        return spark.read.parquet(publish(rows, f"{output}/related", "table")).select(*rows.columns)
    return rows


def upsert_related_run(spark: SparkSession, location: str) -> DataFrame:
    return upsert_related_job(spark, location, fresh_dir(spark, "upsert_related"))


def catalog_export_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The catalog after all crawls, one flat row per product.  With ``output``
    it is written there as JSON lines, which most tools read."""
    t = Tables(spark, location)
    # Read for the variants, the references and three kinds of names: parse once.
    docs = checkpointed(_docs(t, dedupe=False).select(
        "seq", "fetched_at", "external_id", "name", "is_in_stock", "installment_count", "variants", "images", "category_external_id", "category_name",
        "brand_external_id", "brand_name", "brand_logo_url", "seller_external_id", "seller_name", "seller_rating", "positive_ratio"))
    rows = export.catalog_export(docs, t.all("products"), changes.upsert_variants(_stored(t), docs),
                                 checkpointed(changes.upsert_categories(t.live("categories"), _tree_rows(t))), t.all("brands"), t.all("sellers"))
    if output:
        rows = checkpointed(rows)
        rows.write.json(f"{output}/catalog", ignoreNullFields=False)
    return rows


def catalog_export_run(spark: SparkSession, location: str) -> DataFrame:
    return catalog_export_job(spark, location, fresh_dir(spark, "catalog_export"))


def product_references(merged: DataFrame, stored_all: DataFrame, docs: DataFrame, saved: DataFrame) -> DataFrame:
    """``category_id``, ``brand_id`` and ``seller_id`` for the merged products.

    A fetched product takes the category, brand and seller named by its latest
    fetch, resolved to ids through the related rows; a product that was not
    fetched keeps its stored references."""
    latest = docs.groupBy("external_id").agg(F.max_by(
        F.struct("category_external_id", "brand_external_id", "seller_external_id"),
        F.struct("fetched_at", "seq")).alias("_ref"))

    def ids(table: str, name: str) -> DataFrame:
        return saved.where(F.col("table") == table).select(F.col("external_id").alias(f"_{name}_ext"),
                                                              F.col("id").alias(f"_{name}_id"))

    stored = stored_all.select("external_id", F.col("category_id").alias("_sc"), F.col("brand_id").alias("_sb"),
                               F.col("seller_id").alias("_ss"))
    j = (merged.join(latest, "external_id", "left").join(stored, "external_id", "left")
         .withColumn("_category_ext", F.col("_ref.category_external_id"))
         .withColumn("_brand_ext", F.col("_ref.brand_external_id"))
         .withColumn("_seller_ext", F.col("_ref.seller_external_id"))
         .join(ids("categories", "category"), "_category_ext", "left")
         .join(ids("brands", "brand"), "_brand_ext", "left")
         .join(ids("sellers", "seller"), "_seller_ext", "left"))
    fetched = F.col("_ref").isNotNull()
    return j.select(*merged.columns,
                    F.when(fetched, F.col("_category_id")).otherwise(F.col("_sc")).alias("category_id"),
                    F.when(fetched, F.col("_brand_id")).otherwise(F.col("_sb")).alias("brand_id"),
                    F.when(fetched, F.col("_seller_id")).otherwise(F.col("_ss")).alias("seller_id"))


def product_ids(stored_all: DataFrame, docs: DataFrame) -> DataFrame:
    """(external_id, id) of every product the merge keeps: the stored id, else
    the id derived from the external id; ids held by deleted products are left
    out, as the merge leaves them out."""
    stored = stored_all.select("external_id", F.col("id").alias("_sid"), F.col("deleted_at").alias("_del"))
    seen = docs.select("external_id").distinct()
    j = stored.join(seen, "external_id", "full_outer").where(F.col("_del").isNull())
    return j.select("external_id", F.coalesce("_sid", hashed_id("product", "external_id")).alias("id"))
