"""Statistics, trends, anomalies and the periodic analysis pass.

The stats routes read live rows; the trend, anomaly and analysis queries read
all rows, soft-deleted ones included, as the analysis has always done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import analytics, category_tree
from shelfwatch.operators.priorities import trending_priority_updates
from shelfwatch.plans.context import SNAPSHOT_AS_OF, Tables
from shelfwatch.plans.history_jobs import daily_change_sums_job
from shelfwatch.session import fresh_dir
from shelfwatch.sources.tables import publish
from shelfwatch.sources.topics import encode_messages, write_topic
from shelfwatch.schemas import PRODUCT_PRIORITIES


def product_stats_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return analytics.product_stats(Tables(spark, location).live("products"), as_of)


def category_price_trends_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """How prices moved in the last 30 days in each category and all below it."""
    t = Tables(spark, location)
    return category_tree.category_price_trends(t.live("categories"), t.live("products"), t.live("price_histories"), as_of)


def price_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return analytics.price_stats(Tables(spark, location).live("price_histories"))


def biggest_drops_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF, k: int = 5) -> DataFrame:
    t = Tables(spark, location)
    return analytics.biggest_drops(t.all("price_histories"), t.all("products"), as_of, k)


def favorite_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return analytics.favorite_stats(Tables(spark, location).live("user_favorites"))


def favorite_stats_approx_job(spark: SparkSession, location: str) -> DataFrame:
    return analytics.favorite_stats_approx(Tables(spark, location).live("user_favorites"))


def popular_products_job(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    t = Tables(spark, location)
    return analytics.popular_products(t.all("user_favorites"), t.all("products"), k)


def price_trends_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF, days: int = 30) -> DataFrame:
    return analytics.price_trends(Tables(spark, location).all("price_histories"), as_of, days)


def stock_trends_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF, days: int = 30) -> DataFrame:
    return analytics.stock_trends(Tables(spark, location).all("stock_histories"), as_of, days)


def rising_price_products_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.rising_price_products(t.all("products"), t.all("price_histories"))


def falling_stock_products_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.falling_stock_products(t.all("products"), t.all("stock_histories"))


def price_drop_anomalies_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return analytics.price_drop_anomalies(t.all("products"), t.all("price_histories"), as_of)


def stock_spike_anomalies_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return analytics.stock_spike_anomalies(t.all("products"), t.all("stock_histories"), as_of)


def trending_products_job(spark: SparkSession, location: str) -> DataFrame:
    return analytics.trending_products(Tables(spark, location).all("products"))


def analysis_results(t: Tables, as_of, sums: DataFrame | None = None) -> dict[str, DataFrame]:
    products = t.all("products")
    prices = t.all("price_histories")
    stocks = t.all("stock_histories")
    of_log = lambda name, rows: rows if sums is None else sums.where(F.col("log") == name)
    return {
        "rising_price": analytics.rising_price_products(products, of_log("price_histories", prices)),
        "falling_stock": analytics.falling_stock_products(products, of_log("stock_histories", stocks)),
        "price_drop": analytics.price_drop_anomalies(products, prices, as_of),
        "stock_spike": analytics.stock_spike_anomalies(products, stocks, as_of),
        "trending": analytics.trending_products(products).withColumnRenamed("id", "product_id"),
    }


def hourly_analysis_job(spark: SparkSession, location: str, as_of=SNAPSHOT_AS_OF,
                        output: str | None = None, topic_options: dict | None = None, sums: str | None = None) -> DataFrame:
    """The periodic analysis: each result set keeps its own order and limit.

    With ``sums``, the folder of ``daily_change_sums_job``, means over all time
    come from the sums kept there, and only the latest days of the logs are read.

    With ``output`` set, each result set is written under it and a priority-8
    message per trending product is published (to Kafka when
    ``topic_options`` are given, else to ``<output>/product-priorities``).
    """
    t = Tables(spark, location)
    results = analysis_results(t, as_of, daily_change_sums_job(spark, location, sums) if sums else None)
    rows = None
    for kind, df in results.items():
        part = df.select(F.lit(kind).alias("kind"), "product_id", "external_id")
        rows = part if rows is None else rows.unionByName(part)
    if output:
        for kind, df in results.items():
            publish(df, f"{output}/{kind}")
        updates = trending_priority_updates(results["trending"])
        write_topic(encode_messages(updates, "key", ["product_id", "priority"]), PRODUCT_PRIORITIES,
                    topic_options, f"{output}/{PRODUCT_PRIORITIES}")
    return rows


def hourly_analysis_run(spark: SparkSession, location: str) -> DataFrame:
    """Run the analysis with its writes into a fresh folder and return the rows."""
    return hourly_analysis_job(spark, location, output=fresh_dir(spark, "hourly_analysis"))
