"""Fetched marketplace responses decoded with fixed schemas.

Inputs are tables of already fetched responses, ``(seq, fetched_at,
request_id, body)``.  A body is accepted only when it is one strict JSON object
whose present fields have the declared types; anything else is rejected whole
and kept, with its raw text and a reason, in a quarantine DataFrame.  Absent
fields take zero values (``''``, ``0``, ``false``, empty array).  Keys match
case-sensitively.  A number given for a string field is accepted as its text.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from shelfwatch.schemas import CATEGORY_TREE_DDL, CORRUPT, LISTING_DDL, PRODUCT_DOC_DDL, STRICT_JSON

TREE_REQUEST = "categories"


# Marks the end of a body; made anew by each process, so that no body can hold it.
_END = f"end_{uuid4().hex}"
# How a string field may be written: as text, as a number, or as null.
_TEXT_OR_NUMBER = "^(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT|VOID)"


def strict_json(body: Column, ddl: str) -> Column:
    """``body`` as one JSON object of the given schema, else null.

    The body is parsed once, as the first of two elements of an array; the
    second marks its end.  So text after the object, and a body that closes the
    array itself, are both found out.  Spark takes an object or a boolean given
    for a string field as its text; bodies that may have one are looked at again.
    """
    if ddl.startswith("map"):
        kind, texts, lists, typed = ddl, [], [], F.lit(True)
    else:
        fields = StructType.fromDDL(ddl)
        kind, texts = f"STRUCT<{ddl}, {_END} INT>", _string_fields(fields)
        lists = [f.name for f in fields if f.dataType == ArrayType(StringType())]
        typed = _has_types(F.from_json(body, _as_variants(fields), STRICT_JSON), fields)
    wrapped = F.concat(F.lit(f'{{"{_END}":['), body, F.lit(f',{{"{_END}":0}}]}}'))
    parsed = F.from_json(wrapped, f"{_END} ARRAY<{kind}>, {CORRUPT} STRING", STRICT_JSON)
    doubtful = body.rlike(rf'"(?:{"|".join(texts)})"\s*:\s*[^\s"0-9n-]') if texts else F.lit(False)

    def whole(doc: Column) -> Column:
        parts = doc[_END]
        found = F.get(parts, 0)
        odd_items = [F.coalesce(F.exists(found[name], lambda item: item.rlike(r"^([\[{]|true$|false$)")), F.lit(False)) for name in lists]
        sure = ~reduce(Column.__or__, odd_items, doubtful)
        return F.when(doc[CORRUPT].isNull() & (F.size(parts) == 2) & F.get(parts, 1)[_END].isNotNull() & (sure | typed), found)

    # A lambda's argument is evaluated once, however often it is used.
    return F.get(F.transform(F.array(parsed), whole), 0)


def _string_fields(kind: DataType) -> list[str]:
    """Names of all string fields, at any depth."""
    if isinstance(kind, ArrayType):
        return _string_fields(kind.elementType)
    found = set()
    for field in kind.fields if isinstance(kind, StructType) else []:
        if field.name != CORRUPT:
            found |= {field.name} if isinstance(field.dataType, StringType) else set(_string_fields(field.dataType))
    return sorted(found)


def _as_variants(kind: DataType) -> DataType:
    """The schema with variants for strings, which keep the type they were written in."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, f.dataType if f.name == CORRUPT else _as_variants(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_as_variants(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _has_types(value: Column, kind: DataType) -> Column:
    """Whether all strings of ``value``, parsed with variants, were written as text or numbers."""
    if isinstance(kind, StructType):
        return reduce(Column.__and__, [_has_types(value[f.name], f.dataType) for f in kind.fields if f.name != CORRUPT])
    if isinstance(kind, ArrayType):
        return value.isNull() | F.forall(value, lambda item: _has_types(item, kind.elementType))
    return value.isNull() | F.schema_of_variant(value).rlike(_TEXT_OR_NUMBER) if isinstance(kind, StringType) else F.lit(True)


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated once per row.

    A plain projection would let the optimizer push later filters below it
    and repeat the parse once per reference; a one-element ``explode`` is a
    generator, which filters on its output cannot be pushed through.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def _rejection(body: Column, doc: Column) -> Column:
    return (F.when(body.isNull(), F.lit("null_body"))
            .when(doc.isNull() | doc[CORRUPT].isNotNull(), F.lit("malformed")))


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _n(c: Column, kind: str = "bigint") -> Column:
    return F.coalesce(c, F.lit(0).cast(kind))


def _b(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _attrs(arr: Column) -> Column:
    return F.transform(F.coalesce(arr, F.array()), lambda a: F.struct(
        _s(a["name"]).alias("name"), _s(a["id"]).alias("id"), _s(a["value"]).alias("value")))


def _decode_products(pages: DataFrame) -> DataFrame:
    doc = F.col("_doc")
    reason = _rejection(F.col("body"), doc).when(_s(doc["id"]) == "", F.lit("empty_id"))
    return with_parsed(pages, "_doc", strict_json(F.col("body"), PRODUCT_DOC_DDL)).withColumn("reason", reason)


def decoded_documents(pages: DataFrame) -> DataFrame:
    """Each fetch once, decoded; rejected ones have a ``reason`` and keep their raw ``body``."""
    return _raw_if_rejected(_decode_products(pages))


def product_documents(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted product documents, one row per fetch, fields zero-valued.

    Copies of a fetch (same ``seq``) count once.  Catalyst prunes the columns a
    caller does not select out of the de-duplicating aggregate, so only the
    needed fields are shuffled.
    """
    docs = accepted_documents(_decode_products(pages))
    return docs.dropDuplicates(["seq"]) if dedupe else docs


def accepted_documents(decoded: DataFrame) -> DataFrame:
    """The accepted ones of decoded product documents, fields zero-valued."""
    d = F.col("_doc")
    return decoded.where(F.col("reason").isNull()).select(
        "seq", "fetched_at", "request_id",
        d["id"].alias("external_id"),
        _s(d["name"]).alias("name"),
        _s(d["description"]).alias("description"),
        _s(d["url"]).alias("url"),
        _s(d["categoryId"]).alias("category_external_id"),
        _s(d["categoryName"]).alias("category_name"),
        _s(d["brandId"]).alias("brand_external_id"),
        _s(d["brandName"]).alias("brand_name"),
        _s(d["brandLogoUrl"]).alias("brand_logo_url"),
        _s(d["sellerId"]).alias("seller_external_id"),
        _s(d["sellerName"]).alias("seller_name"),
        _n(d["sellerRating"], "double").alias("seller_rating"),
        _n(d["positiveRatio"], "double").alias("positive_ratio"),
        _n(d["rating"], "double").alias("rating"),
        _n(d["ratingCount"]).alias("rating_count"),
        _n(d["favoriteCount"]).alias("favorite_count"),
        _n(d["commentCount"]).alias("comment_count"),
        _b(d["isInStock"]).alias("is_in_stock"),
        _n(d["discountRate"]).alias("discount_rate"),
        _b(d["hasVideo"]).alias("has_video"),
        _n(d["installmentCount"]).alias("installment_count"),
        F.transform(F.coalesce(d["images"], F.array()), lambda i: F.struct(
            _s(i["id"]).alias("id"), _s(i["url"]).alias("url"), _b(i["isMain"]).alias("is_main"))).alias("images"),
        F.transform(F.coalesce(d["videos"], F.array()), lambda v: F.struct(
            _s(v["id"]).alias("id"), _s(v["url"]).alias("url"))).alias("videos"),
        F.transform(F.coalesce(d["variants"], F.array()), lambda v: F.struct(
            _s(v["id"]).alias("id"),
            _n(v["price"], "double").alias("price"),
            _n(v["originalPrice"], "double").alias("original_price"),
            _n(v["discountRate"]).alias("discount_rate"),
            _n(v["stockCount"]).alias("stock_count"),
            _b(v["isInStock"]).alias("is_in_stock"),
            _attrs(v["attributes"]).alias("attributes"))).alias("variants"),
        _attrs(d["attributes"]).alias("attributes"),
        F.coalesce(d["relatedProductIds"], F.array().cast("array<string>")).alias("related_product_ids"),
    )


def _raw_if_rejected(decoded: DataFrame) -> DataFrame:
    """Each fetch once; only rejected ones keep their raw body."""
    return decoded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).dropDuplicates(["seq"])


def decoded_products(pages: DataFrame) -> DataFrame:
    """One summary row per product fetch; rejected ones have a ``reason`` and their raw ``body`` instead."""
    d, size = F.col("_doc"), lambda items: F.coalesce(F.size(F.col("_doc")[items]), F.lit(0))
    return _raw_if_rejected(_decode_products(pages)).select(
        "seq", "fetched_at", "request_id", "body", "reason", d["id"].alias("external_id"), _s(d["name"]).alias("name"),
        _s(d["categoryId"]).alias("category_external_id"), _b(d["isInStock"]).alias("is_in_stock"),
        size("variants").alias("variant_count"), size("images").alias("image_count"), size("attributes").alias("attribute_count"))


def accepted_products(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(
        "seq", "fetched_at", "external_id", "name", "category_external_id", "is_in_stock", "variant_count", "image_count", "attribute_count")


def parse_products(pages: DataFrame) -> DataFrame:
    """One summary row per accepted product fetch."""
    return accepted_products(decoded_products(pages))


def decoded_trees(catalog_pages: DataFrame) -> DataFrame:
    """One row per category-tree response with its ``elements``, or a ``reason`` and the raw ``body``."""
    trees = with_parsed(catalog_pages.where(F.col("request_id") == TREE_REQUEST), "_doc", strict_json(F.col("body"), CATEGORY_TREE_DDL))
    return _raw_if_rejected(trees.withColumn("reason", _rejection(F.col("body"), F.col("_doc")))).select(
        "seq", "fetched_at", "request_id", "body", "reason", F.col("_doc.categories").alias("elements"))


def tree_rows(decoded: DataFrame) -> DataFrame:
    """One row per element of each accepted tree."""
    c = F.col("c")
    return decoded.where(F.col("reason").isNull()).select("seq", "fetched_at", F.posexplode("elements").alias("position", "c")).select(
        "seq", "fetched_at", F.col("position").cast("int").alias("position"),
        c["id"].cast("string").alias("external_id"), c["name"].alias("name"),
        c["parentId"].cast("string").alias("parent_external_id"), c["level"].alias("level"), F.lit(True).alias("is_active"))


def parse_categories(catalog_pages: DataFrame) -> DataFrame:
    """One row per element of each accepted category-tree response."""
    return tree_rows(decoded_trees(catalog_pages))


def decoded_listings(catalog_pages: DataFrame) -> DataFrame:
    """One row per category listing with its ``elements``, or a ``reason`` and the raw ``body``."""
    listings = with_parsed(catalog_pages.where(F.col("request_id") != TREE_REQUEST), "_doc", strict_json(F.col("body"), LISTING_DDL))
    return _raw_if_rejected(listings.withColumn("reason", _rejection(F.col("body"), F.col("_doc")))).select(
        "seq", "fetched_at", "request_id", "body", "reason", F.col("_doc.products").alias("elements"))


def listing_rows(decoded: DataFrame) -> DataFrame:
    """One row per listed product id of each accepted listing."""
    return decoded.where(F.col("reason").isNull()).select(
        "seq", "fetched_at", F.col("request_id").alias("category_external_id"), F.posexplode("elements").alias("position", "p")).select(
        "seq", "fetched_at", "category_external_id", F.col("position").cast("int").alias("position"), _s(F.col("p")["id"]).alias("product_external_id"))


def parse_listings(catalog_pages: DataFrame) -> DataFrame:
    """One row per listed product id of each accepted category listing."""
    return listing_rows(decoded_listings(catalog_pages))


def rejected(decoded: DataFrame) -> DataFrame:
    """Quarantine: rejected responses with ``seq``, raw body and a reason."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "fetched_at", "request_id", "body", "reason")


def rejected_product_pages(pages: DataFrame) -> DataFrame:
    return rejected(decoded_products(pages))


def rejected_category_trees(catalog_pages: DataFrame) -> DataFrame:
    return rejected(decoded_trees(catalog_pages))


def rejected_listings(catalog_pages: DataFrame) -> DataFrame:
    return rejected(decoded_listings(catalog_pages))


def listed_ids(catalog_pages: DataFrame) -> DataFrame:
    """Listing rows naming a product (``''`` excluded)."""
    return parse_listings(catalog_pages).where(F.col("product_external_id") != "")
