"""Jobs over the message topics and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.plans.context import Tables
from shelfwatch.schemas import PRODUCT_UPDATES
from shelfwatch.session import fresh_dir
from shelfwatch.sources import requests, topics
from shelfwatch.sources.tables import publish


def read_topic_job(spark: SparkSession, location: str, topic: str = PRODUCT_UPDATES) -> DataFrame:
    return topics.read_topic(Tables(spark, location).raw("topic_records"), topic)


def decode_messages_job(spark: SparkSession, location: str) -> DataFrame:
    return topics.decode_messages(Tables(spark, location).raw("topic_records"))


def decode_messages_run(spark: SparkSession, location: str) -> DataFrame:
    """Decoded records of all topics, written by status; those that fail keep their raw value."""
    rows = topics.decode_all(topics.unique_records(Tables(spark, location).raw("topic_records")))
    raw = F.when(F.col("status") == "rejected", F.col("value"))
    rows = rows.select(*topics.DECODED_COLUMNS, "key", "timestamp", raw.alias("value"))
    path = publish(rows, fresh_dir(spark, "decoded/topic_records"), "status")
    return spark.read.schema(rows.schema).parquet(path).select(*topics.DECODED_COLUMNS)


def decode_requests_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Typed routes of the request log; with ``output`` the requests with
    malformed bodies are written to a quarantine folder there."""
    raw = Tables(spark, location).raw("api_requests")
    if output:
        publish(requests.rejected_requests(raw), f"{output}/quarantine/requests")
    return requests.decode_requests(raw)


def decode_requests_run(spark: SparkSession, location: str) -> DataFrame:
    return decode_requests_job(spark, location, fresh_dir(spark, "decode_requests"))


def write_topic_job(spark: SparkSession, location: str, topic: str = PRODUCT_UPDATES,
                    output: str | None = None, topic_options: dict | None = None) -> DataFrame:
    """Re-publish the decoded product updates as keyed JSON messages and return
    what was written (an exact round trip of the decodable records)."""
    updates = topics.product_updates(Tables(spark, location).raw("topic_records"))
    messages = topics.encode_messages(updates, "external_id", ["external_id", "name", "is_active", "last_updated"])
    target = output or fresh_dir(spark, "write_topic")
    topics.write_topic(messages, topic, topic_options, None if topic_options else target)
    if topic_options:
        return messages
    return spark.read.parquet(target).select("topic", "key", "value")


def write_topic_run(spark: SparkSession, location: str) -> DataFrame:
    return write_topic_job(spark, location)
