"""Fixed schemas of the stored tables, the raw inputs and the JSON payloads.

Nothing is inferred: every read applies one of these schemas, so a changed
file layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

_AUDIT = "id BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP, deleted_at TIMESTAMP"

# Stored snapshot tables (entity tables carry the audit columns).
TABLE_DDL = {
    "categories": f"{_AUDIT}, external_id STRING, name STRING, description STRING, parent_id BIGINT, "
                  "parent_external_id STRING, level INT, is_active BOOLEAN",
    "products": f"{_AUDIT}, external_id STRING, name STRING, description STRING, url STRING, "
                "is_active BOOLEAN, category_id BIGINT, brand_id BIGINT, seller_id BIGINT, rating DOUBLE, "
                "rating_count BIGINT, favorite_count BIGINT, comment_count BIGINT, last_updated TIMESTAMP",
    "variants": f"{_AUDIT}, external_id STRING, product_id BIGINT, price DOUBLE, original_price DOUBLE, "
                "discount_rate BIGINT, stock_count BIGINT, is_active BOOLEAN, available BOOLEAN, "
                "max_months BIGINT, bank_options BIGINT",
    "price_histories": f"{_AUDIT}, seq BIGINT, product_id BIGINT, variant_id BIGINT, previous_price DOUBLE, "
                       "new_price DOUBLE, change_percent DOUBLE",
    "stock_histories": f"{_AUDIT}, seq BIGINT, product_id BIGINT, variant_id BIGINT, previous_stock BIGINT, "
                       "new_stock BIGINT, change_quantity BIGINT",
    "brands": f"{_AUDIT}, external_id STRING, name STRING, logo_url STRING, is_active BOOLEAN",
    "sellers": f"{_AUDIT}, external_id STRING, name STRING, rating DOUBLE, positive_ratio DOUBLE, is_active BOOLEAN",
    "users": f"{_AUDIT}, email STRING",
    "user_favorites": f"{_AUDIT}, user_id BIGINT, product_id BIGINT",
    "notifications": f"{_AUDIT}, user_id BIGINT, product_id BIGINT, message STRING, is_read BOOLEAN, "
                     "delivered_at TIMESTAMP",
    # Raw inputs.
    "product_pages": "seq BIGINT, fetched_at TIMESTAMP, request_id STRING, body STRING",
    "catalog_pages": "seq BIGINT, fetched_at TIMESTAMP, request_url STRING, request_id STRING, body STRING",
    "topic_records": "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP",
    "api_requests": "request_id STRING, received_at TIMESTAMP, method STRING, path STRING, query STRING, "
                    "body STRING",
    "connections": "connection_id BIGINT, user_id BIGINT, connected_at TIMESTAMP, disconnected_at TIMESTAMP",
}

# Readers accept the DDL text directly, so no session is needed at import time.
TABLE_SCHEMAS = TABLE_DDL

CORRUPT = "_corrupt_record"

_ATTRIBUTE = "STRUCT<name: STRING, id: STRING, value: STRING>"

# Product document as served by the marketplace.
PRODUCT_DOC_DDL = (
    "id STRING, name STRING, description STRING, url STRING, categoryId STRING, categoryName STRING, "
    "brandId STRING, brandName STRING, brandLogoUrl STRING, sellerId STRING, sellerName STRING, "
    "sellerRating DOUBLE, positiveRatio DOUBLE, rating DOUBLE, ratingCount BIGINT, favoriteCount BIGINT, "
    "commentCount BIGINT, isInStock BOOLEAN, discountRate BIGINT, hasVideo BOOLEAN, installmentCount BIGINT, "
    "images ARRAY<STRUCT<id: STRING, url: STRING, isMain: BOOLEAN>>, "
    "videos ARRAY<STRUCT<id: STRING, url: STRING>>, "
    "variants ARRAY<STRUCT<id: STRING, price: DOUBLE, originalPrice: DOUBLE, discountRate: BIGINT, "
    f"stockCount: BIGINT, isInStock: BOOLEAN, attributes: ARRAY<{_ATTRIBUTE}>>>, "
    f"attributes ARRAY<{_ATTRIBUTE}>, relatedProductIds ARRAY<STRING>, {CORRUPT} STRING"
)

CATEGORY_TREE_DDL = (
    "categories ARRAY<STRUCT<id: BIGINT, name: STRING, parentId: BIGINT, displayOrder: BIGINT, level: INT, "
    f"url: STRING>>, {CORRUPT} STRING"
)

# totalCount is not declared: it is dropped, so its type must not reject a listing.
LISTING_DDL = f"products ARRAY<STRUCT<id: STRING>>, {CORRUPT} STRING"

# Message values of the three topics.  Timestamps arrive as RFC 3339 text and
# are converted after decoding, so they are strings here.
PRODUCT_UPDATE_DDL = f"external_id STRING, name STRING, is_active BOOLEAN, last_updated STRING, {CORRUPT} STRING"
PRICE_DROP_DDL = (
    "user_id BIGINT, product_id BIGINT, variant_id BIGINT, previous_price DOUBLE, new_price DOUBLE, "
    f"discount_percent DOUBLE, product_name STRING, product_url STRING, {CORRUPT} STRING"
)
PRIORITY_UPDATE_DDL = f"product_id STRING, priority BIGINT, {CORRUPT} STRING"

# Request bodies of the HTTP routes.
ALERT_REQUEST_DDL = f"user_id BIGINT, product_id BIGINT, variant_id BIGINT, discount_percent DOUBLE, {CORRUPT} STRING"
ALERT_DELETE_DDL = f"user_id BIGINT, product_id BIGINT, {CORRUPT} STRING"
PRIORITY_REQUEST_DDL = f"priority BIGINT, {CORRUPT} STRING"
READ_ALL_DDL = f"user_id BIGINT, {CORRUPT} STRING"

# Strict JSON: no single quotes, no NaN or Infinity, keep the raw text of a
# record that does not fit the schema.  Passing options also keeps Catalyst
# from pruning the parse schema, which would hide type errors in unused fields.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

TOPICS = ("product-updates", "user-notifications", "product-priorities")
PRODUCT_UPDATES, USER_NOTIFICATIONS, PRODUCT_PRIORITIES = TOPICS
