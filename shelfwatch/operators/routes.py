"""Answering logged read requests in batch.

A day of ``GET`` requests is answered as one job: each request's parameters
are parsed from its query string or path with the route's rules, and the
answer rows are joined to the request.  Joins never pair a request with more
rows than its answer could hold: paged answers are matched on
(user, 100-row block of positions), so a page touches at most two blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.ranking import positions_within

UINT32_MAX = 4294967295
BLOCK = 100
MAX_PAGE = 10 ** 12
HOUR_MICROS = 3_600_000_000


def query_param(query: Column | str, name: str) -> Column:
    """The first value of ``name`` in a raw query string, ``''`` when absent."""
    query = F.col(query) if isinstance(query, str) else query
    return F.regexp_extract(F.coalesce(query, F.lit("")), rf"(?:^|&){name}=([^&]*)", 1)


def atoi(text: Column) -> Column:
    """A decimal integer with an optional sign, else 0 (a failed parse counts as 0)."""
    return F.coalesce(F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint")), F.lit(0).cast("bigint"))


def uint32(text: Column) -> Column:
    """An unsigned 32-bit decimal integer, else null."""
    value = F.when(text.rlike(r"\A[0-9]{1,10}\z"), text.cast("bigint"))
    return F.when(value <= UINT32_MAX, value)


def notification_page_params(requests: DataFrame) -> DataFrame:
    """user_id, page, limit and the row range of each inbox-list request.

    ``status`` is ``invalid_user`` when user_id is absent or not an unsigned
    32-bit integer.  A page below 1 becomes 1; a limit outside 1..100 becomes 20."""
    user = uint32(query_param("query", "user_id"))
    page = atoi(query_param("query", "page"))
    limit = atoi(query_param("query", "limit"))
    # Pages past MAX_PAGE are as empty as MAX_PAGE itself; the cap keeps the offset in range.
    page = F.when(page <= 0, F.lit(1).cast("bigint")).otherwise(F.least(page, F.lit(MAX_PAGE).cast("bigint")))
    limit = F.when((limit <= 0) | (limit > 100), F.lit(20).cast("bigint")).otherwise(limit)
    staged = requests.select("request_id", "received_at", user.alias("user_id"), page.alias("page"),
                             limit.alias("limit"))
    return staged.select("*", ((F.col("page") - 1) * F.col("limit")).alias("first_offset"),
                         F.when(F.col("user_id").isNull(), F.lit("invalid_user")).otherwise(F.lit("ok"))
                         .alias("status"))


def newest_first_positions(notifications: DataFrame) -> DataFrame:
    """Every live notification with its newest-first position in its user's
    inbox and the user's total; a busy user's inbox is ranked in hourly
    pieces (``positions_within``)."""
    bucket = F.coalesce(-F.floor(F.unix_micros("delivered_at") / F.lit(HOUR_MICROS)), F.lit(1 << 62))
    ranked = positions_within(notifications, ["user_id"], bucket,
                              [F.col("delivered_at").desc(), F.col("id").desc()])
    totals = notifications.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "user_id")


def notification_pages(params: DataFrame, positioned: DataFrame) -> DataFrame:
    """The rows of each valid request's page, matched by (user, block)."""
    ok = params.where(F.col("status") == "ok")
    first_block = F.floor(F.col("first_offset") / BLOCK)
    last_block = F.floor((F.col("first_offset") + F.col("limit") - 1) / BLOCK)
    blocks = ok.select("*", F.explode(F.array_distinct(F.array(first_block, last_block))).alias("_block"))
    rows = positioned.select("*", F.floor((F.col("position") - 1) / BLOCK).alias("_block"))
    j = blocks.join(rows, ["user_id", "_block"])
    j = j.where((F.col("position") > F.col("first_offset")) & (F.col("position") <= F.col("first_offset") + F.col("limit")))
    return j.select("request_id", "user_id", "page", "limit", "position", "id", "product_id", "message", "is_read",
                    "delivered_at", "total")


def history_requests(requests: DataFrame) -> DataFrame:
    """Price-history requests with the product id from the path (unsigned 32-bit, else null)."""
    return requests.select("request_id", "received_at", uint32(F.col("target")).alias("product_id"))


PRODUCT_FILTERS = ["category_id", "brand_id", "is_active"]


def product_list_params(requests: DataFrame) -> DataFrame:
    """Filters and paging of each product-list request.

    Empty filters are skipped; ``active`` of ``true`` keeps active products
    and any other text inactive ones; a category or brand that is not an
    integer fails the request (``status = invalid_filter``).  ``pattern``
    names which filters are set, as three bits."""
    cat_text = query_param("query", "category")
    brand_text = query_param("query", "brand")
    active_text = query_param("query", "active")
    page = atoi(query_param("query", "page"))
    limit = atoi(query_param("query", "limit"))
    page = F.when(page <= 0, F.lit(1).cast("bigint")).otherwise(F.least(page, F.lit(MAX_PAGE).cast("bigint")))
    limit = F.when((limit <= 0) | (limit > 100), F.lit(20).cast("bigint")).otherwise(limit)

    def integer(text):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))

    bad = ((cat_text != "") & integer(cat_text).isNull()) | ((brand_text != "") & integer(brand_text).isNull())
    staged = requests.select(
        "request_id", "received_at", page.alias("page"), limit.alias("limit"),
        F.when(cat_text != "", integer(cat_text)).alias("category_id"),
        F.when(brand_text != "", integer(brand_text)).alias("brand_id"),
        F.when(active_text != "", active_text == "true").alias("is_active"),
        ((F.when(cat_text != "", 4).otherwise(0)) + (F.when(brand_text != "", 2).otherwise(0))
         + (F.when(active_text != "", 1).otherwise(0))).alias("pattern"),
        F.when(bad, F.lit("invalid_filter")).otherwise(F.lit("ok")).alias("status"))
    return staged.withColumn("first_offset", (F.col("page") - 1) * F.col("limit"))


def _pattern_key(pattern: int) -> list:
    """The filter values a product has under a filter pattern (null when unused)."""
    bits = [4, 2, 1]
    return [F.col(c) if pattern & b else F.lit(None).cast("boolean" if c == "is_active" else "bigint")
            for c, b in zip(PRODUCT_FILTERS, bits)]


def product_pages(params: DataFrame, products: DataFrame, patterns: list[int], id_bucket) -> DataFrame:
    """The rows of each valid request's page of live products by id.

    For each filter pattern in use, products are ranked by id within their
    filter values (``positions_within``, split by ``id_bucket``, so the
    unfiltered listing is not ranked in one task) and matched to requests by
    (pattern, filter values, 100-row block)."""
    ranked = None
    for p in patterns:
        keyed = products.select(F.lit(p).alias("pattern"), *[c.alias(f"_k{i}") for i, c in enumerate(_pattern_key(p))],
                                "id", "external_id", "name", "is_active", "category_id", "brand_id")
        part = positions_within(keyed, ["pattern", "_k0", "_k1", "_k2"], id_bucket, [F.col("id").asc()])
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        return None
    keys = ["pattern", "_k0", "_k1", "_k2"]
    totals = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    rows = ranked.select("*", F.floor((F.col("position") - 1) / BLOCK).alias("_block"))
    ok = params.where(F.col("status") == "ok").select(
        "request_id", "page", "limit", "first_offset", "pattern",
        F.col("category_id").alias("_k0"), F.col("brand_id").alias("_k1"), F.col("is_active").alias("_k2"))
    first_block = F.floor(F.col("first_offset") / BLOCK)
    last_block = F.floor((F.col("first_offset") + F.col("limit") - 1) / BLOCK)
    blocks = ok.select("*", F.explode(F.array_distinct(F.array(first_block, last_block))).alias("_block"))
    cond = [blocks[k].eqNullSafe(rows[k]) for k in [*keys, "_block"]]
    j = blocks.join(rows, cond).where(
        (rows["position"] > blocks["first_offset"]) & (rows["position"] <= blocks["first_offset"] + blocks["limit"]))
    j = j.select(blocks["request_id"], blocks["page"], blocks["limit"], rows["position"], rows["id"],
                 rows["external_id"], rows["name"], rows["is_active"], rows["category_id"], rows["brand_id"],
                 *[rows[k] for k in keys])
    return join_totals(j, totals, keys)


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    from shelfwatch.functions.ranking import join_null_safe

    return join_null_safe(rows, totals, keys).drop(*keys)
