"""Cleaning of the price and stock change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collapse_repeats(log: DataFrame, kind: str, previous: str, new: str) -> DataFrame:
    """One row per change that really happened.

    In a variant's order of time, a row with the values of the row before it
    logs the same change again: a price can't move twice from 10 to 9 without
    moving back.  The first row of each run stays, with the number of
    ``repeats`` and the time of the last one.  Rows that lack a variant, a time
    or a value are no part of that order and stay as they are."""
    rows = log.select(F.lit(kind).alias("kind"), "id", "product_id", "variant_id", "created_at",
                      F.col(previous).cast("double").alias("previous_value"), F.col(new).cast("double").alias("new_value"))
    ordered = F.lit(True)
    for column in ("variant_id", "created_at", "previous_value", "new_value"):
        ordered &= F.col(column).isNotNull()
    in_time = Window.partitionBy("variant_id").orderBy("created_at", "id")
    same = (F.lag("previous_value").over(in_time) == F.col("previous_value")) & (F.lag("new_value").over(in_time) == F.col("new_value"))
    runs = rows.where(ordered).withColumn("_begins", (~F.coalesce(same, F.lit(False))).cast("int")) \
        .withColumn("_run", F.sum("_begins").over(in_time))
    fields = ["created_at", "id", "kind", "product_id", "previous_value", "new_value"]
    changes = runs.groupBy("variant_id", "_run").agg(F.min(F.struct(*fields)).alias("first"), (F.count(F.lit(1)) - 1).alias("repeats"),
                                                     F.max("created_at").alias("last_logged_at"))
    columns = ["kind", "id", "product_id", "variant_id", "created_at", "previous_value", "new_value", "repeats", "last_logged_at"]
    alone = rows.where(~ordered).withColumn("repeats", F.lit(0).cast("bigint")).withColumn("last_logged_at", F.col("created_at"))
    return changes.select("variant_id", "first.*", "repeats", "last_logged_at").select(*columns).unionByName(alone.select(*columns))
