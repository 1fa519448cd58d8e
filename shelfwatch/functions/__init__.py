"""Shared column expressions and ranking helpers."""

from shelfwatch.functions.expressions import (
    attribute_value_key,
    fixed_decimals,
    installment_terms,
    notification_key,
    offset_bounds,
    page_bounds,
    percent_change,
    price_drop_text,
    query_escape,
    rfc3339_micros,
    ts_literal,
    utc_day,
    within_last,
)
from shelfwatch.functions.ranking import positions_within, quantile_bucket

__all__ = [
    "attribute_value_key", "fixed_decimals", "installment_terms", "notification_key", "offset_bounds",
    "page_bounds", "percent_change", "price_drop_text", "query_escape", "rfc3339_micros", "ts_literal",
    "utc_day", "within_last", "positions_within", "quantile_bucket",
]
