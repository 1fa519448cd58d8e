"""Jobs that clean the stored change logs and keep them by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import DAY_COLUMN, utc_day
from shelfwatch.operators import analytics
from shelfwatch.operators.history import collapse_repeats
from shelfwatch.plans.context import Tables
from shelfwatch.session import fresh_dir
from shelfwatch.sources.tables import latest_version, publish, table_path


def clean_change_logs_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The real price and stock changes.  With ``output`` both histories are
    written there without their repeated rows."""
    t = Tables(spark, location)
    prices, stocks = t.live("price_histories"), t.live("stock_histories")
    cleaned = collapse_repeats(prices, "price", "previous_price", "new_price").unionByName(
        collapse_repeats(stocks, "stock", "previous_stock", "new_stock"))
    if output:
        cleaned = spark.read.parquet(publish(cleaned, f"{output}/changes"))
        for kind, history in (("price", prices), ("stock", stocks)):
            publish(history.join(cleaned.where(cleaned["kind"] == kind).select("id"), "id", "left_semi"), f"{output}/{kind}_histories")
    return cleaned


def clean_change_logs_run(spark: SparkSession, location: str) -> DataFrame:
    return clean_change_logs_job(spark, location, fresh_dir(spark, "clean_change_logs"))


# Changes may be logged with a time some days back; that many days are summed again.
LATE_DAYS = 3
_LOGS = {"price_histories": "change_percent", "stock_histories": "change_quantity"}


def store_by_day(spark: SparkSession, location: str, output: str) -> None:
    """Copy both change logs to ``output`` with a folder for each day, so that
    reports on the last days open only those.  Jobs read the copy like the original."""
    for name in _LOGS:
        rows = Tables(spark, location).all(name).drop(DAY_COLUMN).withColumn(DAY_COLUMN, utc_day("created_at"))
        # A busy day goes to several files, each with some of its products.
        rows.repartition(DAY_COLUMN, F.pmod(F.xxhash64("product_id"), F.lit(8))).write.partitionBy(DAY_COLUMN).parquet(table_path(output, name))


def daily_change_sums_job(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Number and sum of every product's price and stock changes per day, kept under ``output``.

    A later run reads only the days since the last one, and ``LATE_DAYS`` before."""
    t = Tables(spark, location)
    last = latest_version(spark, output)
    known = spark.read.parquet(last) if last else None
    newest = known.agg(F.max("day")).first()[0] if last else None
    parts = []
    for name, value in _LOGS.items():
        rows = t.all(name)
        if newest:
            since = F.lit(newest) - F.lit(LATE_DAYS)
            rows = rows.where(F.col(DAY_COLUMN) >= since if DAY_COLUMN in rows.columns else F.lit(True)).where(utc_day("created_at") >= since)
        parts.append(analytics.day_sums(rows, value).select(F.lit(name).alias("log"), "*"))
    sums = parts[0].unionByName(parts[1])
    if newest:
        sums = known.where(F.col("day").isNull() | (F.col("day") < F.lit(newest) - F.lit(LATE_DAYS))).unionByName(sums)
    return spark.read.parquet(publish(sums, output))


def daily_change_sums_run(spark: SparkSession, location: str) -> DataFrame:
    return daily_change_sums_job(spark, location, fresh_dir(spark, "daily_change_sums"))
