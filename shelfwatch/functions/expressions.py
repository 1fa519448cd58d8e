"""Column expressions shared by the operators.  All run inside the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)

# The partition column of tables that are stored by day.
DAY_COLUMN = "day"


def ts_literal(value) -> Column:
    """A timestamp literal from a datetime or ISO text, read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def within_last(ts: Column | str, as_of, span: dt.timedelta) -> Column:
    """Strict look-back bound with no upper end: ``ts > as_of - span``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts > ts_literal(as_of) - F.lit(span)


def rows_within_last(rows: DataFrame, as_of, span: dt.timedelta, ts: str = "created_at") -> DataFrame:
    """Rows with ``ts > as_of - span``.  A table stored by day is read from that day on."""
    found = within_last(ts, as_of, span)
    if DAY_COLUMN in rows.columns:
        found &= F.col(DAY_COLUMN) >= F.to_date(ts_literal(as_of) - F.lit(span))
    return rows.where(found)


def utc_day(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def percent_change(old: Column | str, new: Column | str) -> Column:
    """``((new - old) / old) * 100`` in double arithmetic, 0 when old is 0."""
    old = F.col(old) if isinstance(old, str) else old
    new = F.col(new) if isinstance(new, str) else new
    return F.when(old == 0, F.lit(0.0)).otherwise(((new - old) / old) * F.lit(100.0))


def query_escape(text: Column) -> Column:
    """Form-style query escaping: letters, digits and ``- _ . ~`` stay, a space
    becomes ``+``, every other UTF-8 byte becomes ``%XX``.  Spark's
    ``url_encode`` differs only on ``*`` (kept) and ``~`` (escaped)."""
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def attribute_value_key(attribute_id: Column | str, value: Column | str) -> Column:
    """Key of an attribute value: attribute id, ``-``, escaped value."""
    attribute_id = F.col(attribute_id) if isinstance(attribute_id, str) else attribute_id
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(attribute_id, F.lit("-"), query_escape(value))


def fixed_decimals(x: Column | str, digits: int) -> Column:
    """Fixed-point text rounded from the double's exact binary value, no grouping."""
    x = F.col(x) if isinstance(x, str) else x
    pattern = "0." + "0" * digits if digits else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def price_drop_text(name: Column | str, new_price: Column | str, old_price: Column | str,
                    percent: Column | str) -> Column:
    """Display text of a price-drop notification."""
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(
        F.lit("Price drop alert: "), name,
        F.lit(" is now "), fixed_decimals(new_price, 2),
        F.lit(" (was "), fixed_decimals(old_price, 2),
        F.lit(", "), fixed_decimals(percent, 1), F.lit("% discount)"),
    )


def notification_key(user_id: Column | str, product_id: Column | str) -> Column:
    """Message key of a price drop: ``price-drop-<user>-<product>``."""
    user_id = F.col(user_id) if isinstance(user_id, str) else user_id
    product_id = F.col(product_id) if isinstance(product_id, str) else product_id
    return F.concat(F.lit("price-drop-"), user_id.cast("string"), F.lit("-"), product_id.cast("string"))


def installment_terms(count: Column | str) -> list[Column]:
    """available, max_months and bank_options from a document's installment count."""
    count = F.col(count) if isinstance(count, str) else count
    return [(count > 0).alias("available"), count.alias("max_months"), F.lit(0).cast("bigint").alias("bank_options")]


def page_bounds(page: int | None = 1, limit: int | None = 20) -> tuple[int, int, int]:
    """Paging rule of the list routes: a page below 1 becomes 1, a limit outside
    1..100 becomes 20 (it is reset, not clamped).  Returns (page, limit, offset)."""
    page = 1 if page is None or page <= 0 else int(page)
    limit = 20 if limit is None or limit < 1 or limit > 100 else int(limit)
    return page, limit, (page - 1) * limit


def offset_bounds(limit: int | None = 20, offset: int | None = 0) -> tuple[int, int]:
    """Limit/offset rule of the unread route: bad limits become 20, negative offsets 0."""
    limit = 20 if limit is None or limit < 1 or limit > 100 else int(limit)
    offset = 0 if offset is None or offset < 0 else int(offset)
    return limit, offset


def rfc3339_micros(ts: Column | str) -> Column:
    """RFC 3339 text in UTC at microsecond precision."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def strict_int_text(text: Column) -> Column:
    """A non-negative decimal integer of 64 bits given as text, else null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
