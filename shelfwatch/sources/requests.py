"""The HTTP request log sorted into typed requests.

Each route's request becomes a row of a typed DataFrame, so a day of requests
is applied as one batch job instead of one database round trip per call.  A
retried request logged twice (same ``request_id``) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import strict_int_text
from shelfwatch.sources.payloads import strict_json, with_parsed
from shelfwatch.schemas import (
    ALERT_DELETE_DDL,
    ALERT_REQUEST_DDL,
    CORRUPT,
    PRIORITY_REQUEST_DDL,
    READ_ALL_DDL,
)

# (route, method, path pattern); a group in the pattern is the path's id segment.
ROUTES = [
    ("create_alert", "POST", r"^/api/v1/analyzer/alerts/price\z"),
    ("delete_alert", "DELETE", r"^/api/v1/analyzer/alerts/price/([^/]+)\z"),
    ("set_priority", "POST", r"^/api/v1/crawler/products/([^/]+)/priority\z"),
    ("crawl_category", "POST", r"^/api/v1/crawler/crawl/category/([^/]+)\z"),
    ("crawl_product", "POST", r"^/api/v1/crawler/crawl/product/([^/]+)\z"),
    ("mark_all_read", "PUT", r"^/api/v1/notifications/read-all\z"),
    ("mark_read", "PUT", r"^/api/v1/notifications/([^/]+)/read\z"),
    ("list_notifications", "GET", r"^/api/v1/notifications\z"),
    ("unread_notifications", "GET", r"^/api/v1/notifications/unread\z"),
    ("list_products", "GET", r"^/api/v1/crawler/products\z"),
    ("price_trends", "GET", r"^/api/v1/analyzer/trends/prices\z"),
    ("stock_trends", "GET", r"^/api/v1/analyzer/trends/stock\z"),
    ("price_history", "GET", r"^/api/v1/analyzer/history/prices/([^/]+)\z"),
]

UINT32_MAX = 4294967295


def unique_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def _route_of(method: Column, path: Column) -> tuple[Column, Column]:
    route = None
    target = None
    for name, verb, pattern in ROUTES:
        hit = (method == verb) & path.rlike(pattern)
        seg = F.regexp_extract(path, pattern, 1) if "(" in pattern else F.lit(None).cast("string")
        route = F.when(hit, F.lit(name)) if route is None else route.when(hit, F.lit(name))
        target = F.when(hit, seg) if target is None else target.when(hit, seg)
    return route.otherwise(F.lit("unknown")), target


def body_is_object(body: Column) -> Column:
    """True when the body is absent or one strict JSON object."""
    return body.isNull() | strict_json(body, "map<string,string>").isNotNull()


def decode_requests(requests: DataFrame) -> DataFrame:
    """One row per request: route, id segment of the path, and body check."""
    route, target = _route_of(F.col("method"), F.col("path"))
    return unique_requests(requests).select(
        "request_id", "received_at", route.alias("route"), target.alias("target"),
        body_is_object(F.col("body")).alias("body_ok"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Quarantine: requests whose body is not a strict JSON object."""
    return (unique_requests(requests).where(~body_is_object(F.col("body")))
            .select("request_id", "received_at", "method", "path", "body"))


def requests_of(requests: DataFrame, route: str) -> DataFrame:
    """Requests of one route, each once, with the path's id segment as ``target``."""
    _, verb, pattern = next(r for r in ROUTES if r[0] == route)
    picked = unique_requests(requests.where((F.col("method") == verb) & F.col("path").rlike(pattern)))
    seg = F.regexp_extract("path", pattern, 1) if "(" in pattern else F.lit(None).cast("string")
    return picked.withColumn("target", seg)


def _with_body(df: DataFrame, ddl: str) -> DataFrame:
    return with_parsed(df, "_b", strict_json(F.col("body"), ddl))


def alert_create_requests(requests: DataFrame) -> DataFrame:
    """Alert requests with their fields; ``valid_body`` is false when the body
    is not a JSON object with non-negative integer ids and a numeric
    threshold (then the fields are null).  Absent fields are 0."""
    b = F.col("_b")
    staged = _with_body(requests_of(requests, "create_alert"), ALERT_REQUEST_DDL)
    ok = (b.isNotNull() & b[CORRUPT].isNull()
          & (F.coalesce(b["user_id"], F.lit(0)) >= 0) & (F.coalesce(b["product_id"], F.lit(0)) >= 0)
          & (F.coalesce(b["variant_id"], F.lit(0)) >= 0))
    staged = staged.withColumn("valid_body", ok)

    def field(name: str, kind: str) -> Column:
        return F.when(F.col("valid_body"), F.coalesce(b[name], F.lit(0).cast(kind))).alias(name)

    return staged.select("request_id", "received_at", field("user_id", "bigint"), field("product_id", "bigint"),
                         field("variant_id", "bigint"), field("discount_percent", "double"), "valid_body")


def alert_delete_requests(requests: DataFrame) -> DataFrame:
    """Valid alert deletions: an unsigned 32-bit id in the path (ignored
    otherwise) and a JSON body with integer user_id and product_id."""
    b = F.col("_b")
    staged = _with_body(requests_of(requests, "delete_alert"), ALERT_DELETE_DDL)
    path_id = strict_int_text(F.col("target"))
    ok = (path_id.isNotNull() & (path_id <= UINT32_MAX) & b.isNotNull() & b[CORRUPT].isNull()
          & (b["user_id"] >= 0) & (b["product_id"] >= 0))
    return staged.where(ok).select("request_id", "received_at", b["user_id"].alias("user_id"),
                                   b["product_id"].alias("product_id"))


def priority_requests(requests: DataFrame) -> DataFrame:
    """Manual priority requests: external id from the path, priority from the
    body (absent means 0); ``valid_body`` false leaves priority null."""
    b = F.col("_b")
    staged = _with_body(requests_of(requests, "set_priority"), PRIORITY_REQUEST_DDL)
    ok = b.isNotNull() & b[CORRUPT].isNull()
    return staged.select("request_id", "received_at", F.col("target").alias("external_id"),
                         F.when(ok, F.coalesce(b["priority"], F.lit(0).cast("bigint"))).alias("priority"),
                         ok.alias("valid_body"))


def crawl_requests(requests: DataFrame) -> DataFrame:
    """Manual crawl requests: kind ``category`` or ``product`` and the external id."""
    cats = requests_of(requests, "crawl_category").select("request_id", "received_at",
                                                          F.lit("category").alias("kind"),
                                                          F.col("target").alias("external_id"))
    prods = requests_of(requests, "crawl_product").select("request_id", "received_at",
                                                          F.lit("product").alias("kind"),
                                                          F.col("target").alias("external_id"))
    return cats.unionByName(prods)


def mark_read_requests(requests: DataFrame) -> DataFrame:
    """Mark-as-read requests; ``notification_id`` null when the path id is not
    a non-negative integer."""
    return requests_of(requests, "mark_read").select(
        "request_id", "received_at", strict_int_text(F.col("target")).alias("notification_id"))


def read_all_requests(requests: DataFrame) -> DataFrame:
    """Mark-all-read requests; ``user_id`` null when the body has no integer user_id."""
    b = F.col("_b")
    staged = _with_body(requests_of(requests, "mark_all_read"), READ_ALL_DDL)
    ok = b.isNotNull() & b[CORRUPT].isNull() & b["user_id"].isNotNull()
    return staged.select("request_id", "received_at", F.when(ok, b["user_id"]).alias("user_id"))
