"""Statistics, daily trends, anomalies and top-k reports.

Thresholds and time bounds are strict and time filters have no upper end.
Aggregations run before joins, so a join sees one row per product.  Where a
report is capped (the periodic analysis keeps 100 rows), the cap is the
feature and is applied after a deterministic order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import DAY, rows_within_last, utc_day, within_last

ANALYSIS_LIMIT = 100


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def product_stats(products: DataFrame, as_of) -> DataFrame:
    """One row: total, active, new and updated in the last 24 hours."""
    recent_created = within_last("created_at", as_of, DAY)
    recent_updated = within_last("updated_at", as_of, DAY) & (F.col("updated_at") != F.col("created_at"))
    return products.agg(F.count(F.lit(1)).alias("total"), _count_if(F.col("is_active")).alias("active"),
                         _count_if(recent_created).alias("new"), _count_if(recent_updated).alias("updated"))


def price_stats(price_histories: DataFrame) -> DataFrame:
    """All-time mean percent change (0 when empty), increases and decreases."""
    return price_histories.agg(
        F.coalesce(F.avg("change_percent"), F.lit(0.0)).alias("avg_change"),
        _count_if(F.col("change_percent") > 0).alias("increases"),
        _count_if(F.col("change_percent") < 0).alias("decreases"))


def biggest_drops(price_histories: DataFrame, products: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The k most negative changes of the last 24 hours, with product names.

    The look-back filter runs first; adaptive execution broadcasts the small
    filtered side at run time when its measured size allows.
    """
    recent = rows_within_last(price_histories, as_of, DAY).select(
        "id", "product_id", "variant_id", "previous_price", "new_price", "change_percent")
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    order = [F.col("change_percent").asc_nulls_last(), F.col("id").asc()]
    top = recent.join(names, "product_id").orderBy(*order).limit(k)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", "product_id", "product_name", "variant_id", "previous_price", "new_price",
                           "change_percent")


def favorite_stats(user_favorites: DataFrame) -> DataFrame:
    return user_favorites.agg(F.count(F.lit(1)).alias("total_favorites"),
                              F.countDistinct("user_id").alias("users_with_favorites"))


def favorite_stats_approx(user_favorites: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct users.

    With ``rsd = 0.01`` the standard error is 1%, so the estimate is within 5%
    of the exact count far more often than 95% of the time, using a sketch of
    a few kilobytes per partition instead of a distinct shuffle.
    """
    return user_favorites.agg(F.count(F.lit(1)).alias("total_favorites"),
                              F.approx_count_distinct("user_id", rsd).alias("users_with_favorites_est"))


def popular_products(user_favorites: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top k products by number of favorite rows (repeats count)."""
    counts = user_favorites.groupBy("product_id").agg(F.count(F.lit(1)).alias("favorites"))
    names = products.select(F.col("id").alias("product_id"), "name")
    order = [F.col("favorites").desc(), F.col("product_id").asc()]
    top = counts.join(names, "product_id").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "product_id", "name", "favorites")


def _trends(rows: DataFrame, value: str, as_of, days: int | None) -> DataFrame:
    days = 30 if days is None or days <= 0 else int(days)
    recent = rows_within_last(rows, as_of, dt.timedelta(days=days))
    v = F.col(value)
    return (recent.groupBy(utc_day("created_at").alias("date"))
            .agg(F.avg(v.cast("double")).alias("avg_change"), _count_if(v > 0).alias("increases"),
                 _count_if(v < 0).alias("decreases"), _count_if(v == 0).alias("no_change"),
                 F.count(F.lit(1)).alias("total_changes"))
            .orderBy(F.col("date").desc()))


def price_trends(price_histories: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Per UTC day of the last ``days``: mean percent change and counts, newest first."""
    return _trends(price_histories, "change_percent", as_of, days)


def stock_trends(stock_histories: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Per UTC day of the last ``days``: mean stock change and counts, newest first."""
    return _trends(stock_histories, "change_quantity", as_of, days)


def day_sums(rows: DataFrame, value: str) -> DataFrame:
    """Per product and UTC day, the number of changes and their sum.  Sums of
    days add up, so means over all time need no second look at old days."""
    return rows.where(F.col(value).isNotNull()).groupBy("product_id", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), F.sum(F.col(value).cast("double")).alias("total"))


def _mean_change_products(rows: DataFrame, value: str, products: DataFrame, keep, limit: int) -> DataFrame:
    """``rows`` are changes, or their ``day_sums``."""
    mean = F.sum("total") / F.sum("changes") if "total" in rows.columns else F.avg(F.col(value).cast("double"))
    means = rows.groupBy("product_id").agg(mean.alias("avg_change"))
    means = means.where(keep(F.col("avg_change")))
    names = products.select(F.col("id").alias("product_id"), "external_id", "name")
    return means.join(names, "product_id").orderBy("product_id").limit(limit).select(
        "product_id", "external_id", "name", "avg_change")


def rising_price_products(products: DataFrame, price_histories: DataFrame, min_avg: float = 5.0,
                          limit: int = ANALYSIS_LIMIT) -> DataFrame:
    """Products whose all-time mean percent change exceeds ``min_avg``, from price changes or their ``day_sums``."""
    return _mean_change_products(price_histories, "change_percent", products, lambda a: a > min_avg, limit)


def falling_stock_products(products: DataFrame, stock_histories: DataFrame, max_avg: float = -10.0,
                           limit: int = ANALYSIS_LIMIT) -> DataFrame:
    """Products whose all-time mean stock change is below ``max_avg``, from stock changes or their ``day_sums``."""
    return _mean_change_products(stock_histories, "change_quantity", products, lambda a: a < max_avg, limit)


def _anomalies(rows: DataFrame, products: DataFrame, cond, as_of, limit: int) -> DataFrame:
    hits = rows_within_last(rows, as_of, DAY).where(cond).select("product_id")
    names = products.select(F.col("id").alias("product_id"), "external_id", "name")
    return names.join(hits, "product_id", "left_semi").orderBy("product_id").limit(limit)


def price_drop_anomalies(products: DataFrame, price_histories: DataFrame, as_of, below: float = -30.0,
                         limit: int = ANALYSIS_LIMIT) -> DataFrame:
    """Products with any change below ``below`` percent in the last 24 hours."""
    return _anomalies(price_histories, products, F.col("change_percent") < below, as_of, limit)


def stock_spike_anomalies(products: DataFrame, stock_histories: DataFrame, as_of, above: int = 100,
                          limit: int = ANALYSIS_LIMIT) -> DataFrame:
    """Products with any stock rise above ``above`` units in the last 24 hours."""
    return _anomalies(stock_histories, products, F.col("change_quantity") > above, as_of, limit)


def trending_products(products: DataFrame, min_favorites: int = 100, limit: int = ANALYSIS_LIMIT) -> DataFrame:
    """Active products with more than ``min_favorites`` marketplace favorites, most first."""
    order = [F.col("favorite_count").desc(), F.col("id").asc()]
    top = (products.where(F.col("is_active") & (F.col("favorite_count") > min_favorites))
           .select("id", "external_id", "name", "favorite_count").orderBy(*order).limit(limit))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "id", "external_id", "name", "favorite_count")
