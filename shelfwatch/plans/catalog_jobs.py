"""Jobs over the stored catalog: scans, listings, lookups, details, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import catalog
from shelfwatch.plans.context import Tables
from shelfwatch.sources.payloads import TREE_REQUEST


def scan_products_job(spark: SparkSession, location: str) -> DataFrame:
    """Live products with their stored columns."""
    return Tables(spark, location).live("products")


def list_categories_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_categories(Tables(spark, location).live("categories"))


def lookup_categories_job(spark: SparkSession, location: str) -> DataFrame:
    """Look up every category that a fetched listing asked for."""
    t = Tables(spark, location)
    asked = (t.raw("catalog_pages").where(F.col("request_id") != TREE_REQUEST)
             .select(F.col("request_id").alias("requested_id")))
    return catalog.lookup_categories(t.live("categories"), asked)


def list_products_job(spark: SparkSession, location: str, category: int | None = None, brand: int | None = None,
                      active: str | None = None, page: int = 1, limit: int = 20) -> DataFrame:
    return catalog.list_products(Tables(spark, location).live("products"), category, brand, active, page, limit)


def product_details_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return catalog.product_details(t.live("products"), t.live("categories"), t.live("variants"))


def price_history_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.price_history(Tables(spark, location).live("price_histories"))


def stock_history_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.stock_history(Tables(spark, location).live("stock_histories"))
