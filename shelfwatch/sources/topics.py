"""Message topics: reading records once each, decoding the three message shapes,
and encoding rows as keyed JSON messages.

A topic record is ``(topic, partition, offset, key, value, timestamp)``.  A
redelivered record has the same topic, partition and offset and counts once.
Kafka is the production transport (``format("kafka")``); the same functions
accept a table of records, which is how they are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import rfc3339_micros
from shelfwatch.sources.payloads import strict_json, with_parsed
from shelfwatch.sources.tables import stream_source_path
from shelfwatch.schemas import (
    CORRUPT,
    PRICE_DROP_DDL,
    PRIORITY_UPDATE_DDL,
    PRODUCT_PRIORITIES,
    PRODUCT_UPDATE_DDL,
    PRODUCT_UPDATES,
    TABLE_SCHEMAS,
    USER_NOTIFICATIONS,
)

RECORD_KEY = ["topic", "partition", "offset"]

# RFC 3339 date-time: a 'T', optional fraction, and a 'Z' or numeric offset.
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"


def unique_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once."""
    return records.dropDuplicates(RECORD_KEY)


def read_topic(records: DataFrame, topic: str = PRODUCT_UPDATES) -> DataFrame:
    """Every record of one topic, once each, undecoded."""
    return (unique_records(records.where(F.col("topic") == topic))
            .select("partition", "offset", "key", "value", "timestamp"))


def kafka_stream(spark: SparkSession, topic: str, options: dict) -> DataFrame:
    """Records of a Kafka topic from the earliest offset, as a stream.

    Needs the Kafka connector on the classpath.  The checkpoint of the query
    that consumes this stream stores the offsets, so a restart resumes after
    the last processed record.
    """
    reader = (spark.readStream.format("kafka").option("subscribe", topic)
              .option("startingOffsets", "earliest").option("failOnDataLoss", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.lit(topic).alias("topic"), F.col("partition").cast("int"), F.col("offset"),
        F.col("key").cast("string"), F.col("value").cast("string"), F.col("timestamp"))


def record_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A folder or file of topic records read as a stream (the file transport)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["topic_records"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, path))


def _status(doc: Column) -> Column:
    return F.when(doc.isNull() | doc[CORRUPT].isNotNull(), F.lit("rejected")).otherwise(F.lit("ok"))


def decode_all(records: DataFrame) -> DataFrame:
    """Decode every record of the three topics into typed fields.

    ``status`` is ``ok`` when the value is one strict JSON object whose present
    fields have the topic's types, else ``rejected``; then all fields are null.
    ``last_updated`` must be RFC 3339 text; it is converted to UTC with digits
    below the microsecond truncated.  Records of other topics are rejected.
    """
    topic = F.col("topic")
    value = F.col("value")
    upd = strict_json(value, PRODUCT_UPDATE_DDL)
    drop = strict_json(value, PRICE_DROP_DDL)
    prio = strict_json(value, PRIORITY_UPDATE_DDL)
    parsed = F.struct(F.when(topic == PRODUCT_UPDATES, upd).alias("_u"),
                      F.when(topic == USER_NOTIFICATIONS, drop).alias("_d"),
                      F.when(topic == PRODUCT_PRIORITIES, prio).alias("_p"))
    stage = with_parsed(records.select("topic", "partition", "offset", "key", "value", "timestamp"), "_m", parsed)
    stage = stage.select("*", "_m._u", "_m._d", "_m._p").drop("_m")
    u, d, p = F.col("_u"), F.col("_d"), F.col("_p")
    lu_text = u["last_updated"]
    lu = F.expr("try_cast(_u.last_updated AS TIMESTAMP)")
    bad_time = lu_text.isNotNull() & (~lu_text.rlike(RFC3339) | lu.isNull())
    status = (F.when(topic == PRODUCT_UPDATES, F.when(bad_time, F.lit("rejected")).otherwise(_status(u)))
              .when(topic == USER_NOTIFICATIONS, _status(d))
              .when(topic == PRODUCT_PRIORITIES, _status(p))
              .otherwise(F.lit("rejected")))
    staged = stage.withColumn("status", status)
    ok = F.col("status") == "ok"

    def pick(col: Column) -> Column:
        return F.when(ok, col)

    return staged.select(
        "topic", "partition", "offset", "key", "value", "timestamp", "status",
        pick(F.coalesce(u["external_id"], p["product_id"])).alias("external_id"),
        pick(u["name"]).alias("name"),
        pick(u["is_active"]).alias("is_active"),
        pick(lu).alias("last_updated"),
        pick(d["user_id"]).alias("user_id"),
        pick(d["product_id"]).alias("product_id"),
        pick(d["variant_id"]).alias("variant_id"),
        pick(d["previous_price"]).alias("previous_price"),
        pick(d["new_price"]).alias("new_price"),
        pick(d["discount_percent"]).alias("discount_percent"),
        pick(d["product_name"]).alias("product_name"),
        pick(d["product_url"]).alias("product_url"),
        pick(p["priority"]).alias("priority"),
    )


DECODED_COLUMNS = ["topic", "partition", "offset", "status", "external_id", "last_updated", "user_id",
                   "product_id", "variant_id", "discount_percent", "priority"]


def decode_messages(records: DataFrame) -> DataFrame:
    """One typed row per distinct record of the three topics."""
    return decode_all(unique_records(records)).select(*DECODED_COLUMNS)


def rejected_messages(records: DataFrame) -> DataFrame:
    """Quarantine: records that failed to decode, with their raw value."""
    return (decode_all(unique_records(records)).where(F.col("status") == "rejected")
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def decoded_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic decoded ``ok``, each once."""
    return decode_all(unique_records(records.where(F.col("topic") == topic))).where(F.col("status") == "ok")


def product_updates(records: DataFrame) -> DataFrame:
    return decoded_topic(records, PRODUCT_UPDATES).select(
        "partition", "offset", "key", "timestamp", "external_id", "name", "is_active", "last_updated")


def price_drop_messages(records: DataFrame) -> DataFrame:
    return decoded_topic(records, USER_NOTIFICATIONS).select(
        "partition", "offset", "key", "timestamp", "user_id", "product_id", "variant_id", "previous_price",
        "new_price", "discount_percent", "product_name", "product_url")


def priority_updates(records: DataFrame) -> DataFrame:
    return decoded_topic(records, PRODUCT_PRIORITIES).select(
        "partition", "offset", "key", "timestamp", "external_id", "priority")


def encode_messages(df: DataFrame, key: Column | str, fields: list[str]) -> DataFrame:
    """Rows as keyed JSON messages ``(key, value)``.  Timestamp fields are
    written as RFC 3339 text in UTC at microsecond precision."""
    key = F.col(key) if isinstance(key, str) else key
    parts = []
    for name in fields:
        dtype = dict(df.dtypes)[name]
        col = rfc3339_micros(name) if dtype == "timestamp" else F.col(name)
        parts.append(col.alias(name))
    return df.select(key.cast("string").alias("key"), F.to_json(F.struct(*parts)).alias("value"))


def write_topic(messages: DataFrame, topic: str, options: dict | None = None, path: str | None = None) -> None:
    """Publish ``(key, value)`` rows: to Kafka when ``options`` name the
    brokers, else append them as records to a Parquet folder."""
    if options:
        writer = messages.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
    elif path:
        messages.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    else:
        raise ValueError("write_topic needs Kafka options or a folder")
