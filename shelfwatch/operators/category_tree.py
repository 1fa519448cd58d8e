"""The category tree: what lies above each category, and price moves rolled up along it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import rows_within_last
from shelfwatch.session import checkpointed


def ancestors(categories: DataFrame) -> DataFrame:
    """Every ``(id, ancestor_id, distance)``, each category its own ancestor at
    distance 0.  Joining the pairs with themselves doubles their reach, so few
    passes cover any depth; parents that form a loop are listed once each."""
    known = categories.select("id")
    up = categories.select("id", F.col("parent_id").alias("ancestor_id")).join(known.withColumnRenamed("id", "ancestor_id"), "ancestor_id", "left_semi")
    pairs = known.select("id", F.col("id").alias("ancestor_id"), F.lit(0).alias("distance")).unionByName(up.withColumn("distance", F.lit(1)))
    pairs = checkpointed(pairs.groupBy("id", "ancestor_id").agg(F.min("distance").alias("distance")))
    found, before = pairs.count(), 0
    while found > before:
        above = pairs.select(F.col("id").alias("ancestor_id"), F.col("ancestor_id").alias("_top"), F.col("distance").alias("_more"))
        pairs = checkpointed(pairs.join(above, "ancestor_id").groupBy("id", F.col("_top").alias("ancestor_id")).agg(
            F.min(F.col("distance") + F.col("_more")).alias("distance")))
        found, before = pairs.count(), found
    return pairs


def category_price_trends(categories: DataFrame, products: DataFrame, price_histories: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Products and recent price changes of each category and all below it.

    Changes are summed per product, then per category, and only these sums
    move up the tree."""
    change = F.col("change_percent")
    moves = rows_within_last(price_histories, as_of, dt.timedelta(days=days)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(change > 0).alias("increases"), F.count_if(change < 0).alias("decreases"),
        F.count(change).alias("_known"), F.sum(change).alias("_sum"))
    counted = ["changes", "increases", "decreases", "_known", "_sum"]
    own = products.where("category_id is not null").select(F.col("id").alias("product_id"), F.col("category_id").alias("id")).join(
        moves, "product_id", "left").groupBy("id").agg(F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in counted])
    total = ancestors(categories).join(own, "id").groupBy(F.col("ancestor_id").alias("id")).agg(*[F.sum(c).alias(c) for c in ["products", *counted]])
    numbers = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("products", "changes", "increases", "decreases")]
    return categories.select("id", "external_id", "name").join(total, "id", "left").select(
        "external_id", "name", *numbers, F.try_divide("_sum", "_known").alias("avg_change"))
