"""Positions in an order without funnelling a hot group through one task.

A plain ``row_number()`` over ``Window.partitionBy(key)`` puts every row of a
key in a single task, and with no key at all the whole table lands in one
partition.  ``positions_within`` splits each group further by a coarse
*bucket* that is non-decreasing along the order (an hour of a timestamp, an id
range), numbers rows inside each (group, bucket), and adds the number of rows
of the group's earlier buckets, taken from a small count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rank_bucket"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def positions_within(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                     name: str = "position", max_buckets: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its ``keys`` group
    along ``order``.  ``bucket`` must never decrease along ``order``.

    With no keys the count table has one row per bucket; ``max_buckets`` states
    that bound, and only then is the count table broadcast.
    """
    rows = df.withColumn(_BUCKET, bucket)
    counts = rows.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    ranked = rows.withColumn(_LOCAL, F.row_number().over(local))
    if not keys and max_buckets is not None:
        offsets = F.broadcast(offsets)
    out = join_null_safe(ranked, offsets, [*keys, _BUCKET])
    return out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint")).drop(_BUCKET, _LOCAL, _OFFSET)


def last_before(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``, the last non-null ``value`` among the rows before this one
    in its ``keys`` group along ``order``; null when there is none.  ``bucket``
    must never decrease along ``order``."""
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    return _before(df, keys, bucket, order, value, name, lambda c: F.last(c, ignorenulls=True), F.max_by("_value", place), F.coalesce)


def highest_before(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """As ``last_before``, but the highest ``value`` of the rows before."""
    return _before(df, keys, bucket, order, value, name, F.max, F.max("_value"), F.greatest)


def _before(df, keys, bucket, order, value, name, running, of_bucket, joined) -> DataFrame:
    """Rows are walked within their (group, bucket); what earlier buckets leave
    behind comes from a small table of buckets, so no group is walked in one task."""
    rows = df.withColumn(_BUCKET, bucket).withColumn("_value", value)
    earlier = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", running("_value").over(earlier))
    ends = rows.groupBy(*keys, _BUCKET).agg(of_bucket.alias("_end"))
    buckets = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, _BUCKET, running("_end").over(buckets).alias("_carried"))
    out = join_null_safe(rows, carried, [*keys, _BUCKET])
    return out.withColumn(name, joined("_within", "_carried")).drop(_BUCKET, "_value", "_within", "_carried")


def hour_of(time: str) -> Column:
    """The hour of a timestamp as a number: a bucket for orders that begin with
    it.  A missing time comes before all others."""
    return F.coalesce(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)), F.lit(-(1 << 40)).cast("bigint"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, as grouping
    does; the result keeps one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def quantile_bucket(df: DataFrame, column: str, buckets: int) -> Column:
    """A bucket number in ``0..buckets-1`` from approximate quantiles of a
    numeric column; non-decreasing in the column's value.

    The boundaries come from one small sampling pass (``approxQuantile``), so
    the result of ``positions_within`` stays exact: only the split of the work
    depends on them.
    """
    if buckets <= 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted({b for b in df.stat.approxQuantile(column, probs, 0.01) if b is not None})
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    value = F.col(column).cast("double")
    return F.size(F.filter(arr, lambda b: b <= value))
