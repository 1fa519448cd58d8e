"""What a product document names besides the product and its variants: brand,
seller, category, media and attributes, with the links between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import normalize
from shelfwatch.sources.tables import hashed_id

FIELDS = {"name": "string", "url": "string", "value": "string", "rating": "double", "positive_ratio": "double", "is_main": "boolean",
          "product_id": "bigint", "variant_id": "bigint", "attribute_id": "bigint", "value_id": "bigint"}


def _rows(table: str, df: DataFrame, key: Column, stored_id: Column | None = None) -> DataFrame:
    """Rows in the common layout; fields that ``df`` lacks are null."""
    stored_id = F.lit(None).cast("bigint") if stored_id is None else stored_id
    own = df.select("*", stored_id.alias("_stored"), key.alias("_key"))
    return own.select(F.lit(table).alias("table"), "external_id", F.coalesce("_stored", "_key").alias("id"), F.col("_stored").isNull().alias("is_new"),
                      *[(F.col(f) if f in df.columns else F.lit(None)).cast(kind).alias(f) for f, kind in FIELDS.items()])


def with_stored(named: DataFrame, stored: DataFrame) -> DataFrame:
    """``named`` entities with ``_sid``, the stored id of their external id;
    a stored row keeps its fields."""
    fields = [c for c in named.columns if c != "external_id" and c in stored.columns]
    known = stored.select("external_id", F.col("id").alias("_sid"), *[F.col(c).alias(f"_s_{c}") for c in fields])
    return named.join(known, "external_id", "left").select(
        "external_id", "_sid", *[F.when(F.col("_sid").isNull(), F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in fields])


def related_rows(docs: DataFrame, brands: DataFrame, sellers: DataFrame, categories: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """All rows saved with the products, in one table split by ``table``.

    ``brands``, ``sellers`` and ``categories`` are the stored rows: these keep
    their ids and fields, and only what is absent is new, with the fields of
    the fetch that named it first.  Categories get stubs, whose ids are those
    that a later category tree gives them.  ``products`` (``external_id, id``)
    and ``variants`` (``product_external_id, variant_external_id, variant_id``)
    give the ids that media and links point to; what belongs to a product that
    is not there is left out.
    """
    product = products.select(F.col("external_id").alias("product_external_id"), F.col("id").alias("product_id"))
    attributes = normalize.extract_product_attributes(docs)
    variant_values = normalize.extract_variant_attribute_values(docs)
    attribute_id = hashed_id("attribute", "attribute_external_id")
    value_id = hashed_id("attribute_value", "value_key")

    entities = []
    for table, named, stored in (("brands", normalize.extract_brands(docs).withColumnRenamed("logo_url", "url"), brands.withColumnRenamed("logo_url", "url")),
                                 ("sellers", normalize.extract_sellers(docs), sellers),
                                 ("categories", normalize.extract_category_refs(docs).select("external_id", "name"), categories)):
        namespace = {"brands": "brand", "sellers": "seller", "categories": "category"}[table]
        entities.append(_rows(table, with_stored(named, stored), hashed_id(namespace, "external_id"), F.col("_sid")))

    # An attribute that only variants carry has no name: documents name attributes on the product.
    carried = attributes.select("attribute_external_id", "name", "seq").unionByName(
        variant_values.select("attribute_external_id", F.lit(None).cast("string").alias("name"), "seq"))
    named = carried.groupBy("attribute_external_id").agg(F.min_by("name", F.when(F.col("name").isNotNull(), F.col("seq"))).alias("name"))
    entities.append(_rows("attributes", named.withColumn("external_id", F.col("attribute_external_id")), attribute_id))
    values = normalize.attribute_values(docs).withColumn("external_id", F.col("value_key")).withColumn("attribute_id", attribute_id)
    entities.append(_rows("attribute_values", values, value_id))

    for table, rows, fields in (("images", normalize.extract_images(docs), ["url", "is_main"]), ("videos", normalize.extract_videos(docs), ["url"])):
        first = rows.groupBy("product_external_id", "external_id").agg(F.min_by(F.struct(*fields), F.struct("seq", "position")).alias("_f"))
        media = first.select("product_external_id", "external_id", "_f.*").join(product, "product_external_id")
        entities.append(_rows(table, media, hashed_id(table, "product_external_id", "external_id")))

    nameless = F.lit(None).cast("string").alias("external_id")
    on_product = attributes.select("product_external_id", "attribute_external_id", "value_key").distinct().join(product, "product_external_id").select(
        "product_id", attribute_id.alias("attribute_id"), value_id.alias("value_id"), nameless)
    entities.append(_rows("product_attributes", on_product, hashed_id("product_attribute", "product_id", "value_id")))
    pair = ["product_external_id", "variant_external_id"]
    on_variant = variant_values.select(*pair, "attribute_external_id", "value_key").distinct().join(product, "product_external_id").join(
        variants.select(*pair, F.col("variant_id").alias("_vid")), pair, "left").select(
        "product_id", F.coalesce("_vid", hashed_id("variant", *pair)).alias("variant_id"), attribute_id.alias("attribute_id"), value_id.alias("value_id"), nameless)
    entities.append(_rows("variant_attribute_values", on_variant, hashed_id("variant_attribute_value", "variant_id", "value_id")))

    out = entities[0]
    for rows in entities[1:]:
        out = out.unionByName(rows)
    return out
