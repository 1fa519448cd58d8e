"""Jobs of the alert pipeline: from favorites and requests to the alert table,
from product updates to fired price-drop messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import price_drop_text
from shelfwatch.operators import alerts, changes, firing, notifications
from shelfwatch.plans.context import Tables
from shelfwatch.session import checkpointed, fresh_dir
from shelfwatch.sources import payloads, requests, topics
from shelfwatch.sources.tables import hashed_id, publish, publish_split
from shelfwatch.schemas import PRODUCT_UPDATES, USER_NOTIFICATIONS


def default_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    return alerts.default_alerts(Tables(spark, location).live("user_favorites"))


def alert_requests(t: Tables) -> DataFrame:
    """Status of every alert request."""
    return alerts.create_alerts(requests.alert_create_requests(t.raw("api_requests")), t.live("products"),
                                t.live("users"), t.live("variants"))


def accepted_alert_requests(t: Tables) -> DataFrame:
    return alert_requests(t).where(F.col("status") == "accepted")


def create_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    return alert_requests(Tables(spark, location))


def ensure_favorites_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return alerts.ensure_favorites(accepted_alert_requests(t), t.live("user_favorites"))


def create_alerts_run(spark: SparkSession, location: str) -> DataFrame:
    """Decide every alert request and append the accepted ones to the alert table."""
    t = Tables(spark, location)
    publish(all_alerts(t), fresh_dir(spark, "price_alerts"))
    return alert_requests(t)


def ensure_favorites_run(spark: SparkSession, location: str) -> DataFrame:
    """Add the favorites that accepted alerts lack to the favorites table, and return them."""
    t = Tables(spark, location)
    publish(with_missing_favorites(t), fresh_dir(spark, "user_favorites"))
    return ensure_favorites_job(spark, location)


def with_missing_favorites(t: Tables) -> DataFrame:
    """The favorites table with those of accepted alerts; new ids derive from the pair."""
    missing = alerts.ensure_favorites(accepted_alert_requests(t), t.live("user_favorites")).select(
        hashed_id("favorite", "user_id", "product_id").alias("id"), "created_at",
        F.col("created_at").alias("updated_at"), F.lit(None).cast("timestamp").alias("deleted_at"),
        "user_id", "product_id")
    return t.all("user_favorites").unionByName(missing)


def all_alerts(t: Tables) -> DataFrame:
    return alerts.alert_list(t.live("user_favorites"), accepted_alert_requests(t))


def remaining_alerts(t: Tables) -> DataFrame:
    return alerts.remaining_alerts(all_alerts(t), requests.alert_delete_requests(t.raw("api_requests")))


def user_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return alerts.user_alerts(all_alerts(t), t.live("products"))


def delete_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    return remaining_alerts(Tables(spark, location)).select(*alerts.ALERT_COLUMNS)


def alert_table_build_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The persisted alert table.  With ``output`` the table is written there
    as a new version, and the favorites table gains the missing favorites of
    accepted alerts (ids derived from the pair)."""
    t = Tables(spark, location)
    table = alerts.alert_table(all_alerts(t), requests.alert_delete_requests(t.raw("api_requests")))
    table = table.select("seq", *alerts.ALERT_COLUMNS)
    if not output:
        return table
    publish(with_missing_favorites(t), f"{output}/user_favorites")
    return spark.read.parquet(publish(table, f"{output}/price_alerts"))


def alert_table_build_run(spark: SparkSession, location: str) -> DataFrame:
    return alert_table_build_job(spark, location, fresh_dir(spark, "alert_table_build"))


def resolved_updates(t: Tables) -> DataFrame:
    """Decoded product updates of live products, with the product's id."""
    return alerts.resolve_updates(topics.product_updates(t.raw("topic_records")), t.live("products"))


def _recent(t: Tables) -> DataFrame:
    return alerts.newest_changes(t.live("price_histories"))


def recent_price_changes_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return alerts.recent_price_changes(resolved_updates(t), _recent(t))


def alert_matches(t: Tables) -> DataFrame:
    per_product = alerts.product_matches(_recent(t), remaining_alerts(t), t.live("variants"))
    return alerts.match_alerts(resolved_updates(t), per_product)


MATCH_COLUMNS = ["offset", "source", "source_id", "user_id", "product_id", "history_id", "variant_id",
                 "change_percent", "discount_percent"]


def match_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    return alert_matches(Tables(spark, location)).select(*MATCH_COLUMNS)


def fired_matches(t: Tables) -> DataFrame:
    """Fired matches against the tables as they are: every update of a
    product sees the same changes and alerts, so the cooldown runs once per
    product (``apply_cooldown_fixed``)."""
    per_product = alerts.product_matches(_recent(t), remaining_alerts(t), t.live("variants"))
    return alerts.apply_cooldown_fixed(resolved_updates(t), per_product)


def apply_cooldown_job(spark: SparkSession, location: str) -> DataFrame:
    return fired_matches(Tables(spark, location)).drop("partition")


def price_drop_events_job(spark: SparkSession, location: str, output: str | None = None,
                          topic_options: dict | None = None) -> DataFrame:
    """Price-drop messages of fired matches; with ``output`` (or Kafka options)
    each is published to the user-notifications topic under its key."""
    t = Tables(spark, location)
    fired = fired_matches(t)
    events = alerts.price_drop_events(fired, t.live("price_histories"), t.all("products"))
    if output or topic_options:
        topics.write_topic(topics.encode_messages(events, "key", alerts.PRICE_DROP_FIELDS), USER_NOTIFICATIONS,
                           topic_options, f"{output}/{USER_NOTIFICATIONS}" if output else None)
    return events.drop("partition", "fired_at")


def price_drop_events_run(spark: SparkSession, location: str) -> DataFrame:
    return price_drop_events_job(spark, location, fresh_dir(spark, "price_drop_events"))


def deletions(t: Tables) -> DataFrame:
    return requests.alert_delete_requests(t.raw("api_requests"))


def numbered_updates(t: Tables) -> DataFrame:
    """Product updates that run by time, then by the offset and partition of their record."""
    return resolved_updates(t).where("t is not null").select(
        "product_id", "t", F.col("offset").alias("number"), F.col("partition").cast("string").alias("name"))


def _messages(fired: DataFrame, t: Tables) -> DataFrame:
    """Price-drop messages of fired changes, named by the record of their update."""
    fired = fired.select("product_id", "user_id", F.col("number").alias("offset"), F.col("name").cast("int").alias("partition"),
                         F.col("t").alias("fired_at"), "change.*")
    return alerts.change_messages(fired, t.all("products"))


def alert_flow_job(spark: SparkSession, location: str) -> DataFrame:
    """From product updates to price-drop messages, with alerts that are created
    and deleted over time.  Every update sees its product's newest changes of today."""
    t = Tables(spark, location)
    variants = t.live("variants").select(F.col("id").alias("variant_id"), F.lit(True).alias("exists"))
    recent = _recent(t).join(variants, "variant_id", "left").withColumn("exists", F.col("exists").isNotNull())
    recent = recent.groupBy("product_id").agg(F.collect_list(F.struct(
        "history_id", "variant_id", "previous_price", "new_price", "change_percent", "exists")).alias("recent"))
    updates = numbered_updates(t).join(recent, "product_id")
    return _messages(firing.fired_changes(updates, all_alerts(t), deletions(t)), t)


def price_changes_in_order(t: Tables, history: DataFrame) -> DataFrame:
    """Stored price changes and those that crawls found, with their ``place`` among a product's changes.

    ``history`` has the rows of ``change_history``.  At equal times stored changes
    come first, by id; then crawled ones, by fetch and place in the document.
    A stored change exists while its variant is live, a crawled one always does.
    Changes without a time, and those of products that are not live, have no place.
    """
    variants = t.live("variants").select(F.col("id").alias("variant_id"), F.col("external_id").alias("variant_external_id"))
    whole = lambda c: F.col(c).cast("long") if isinstance(c, str) else F.lit(c).cast("long")

    def place(time: str, crawled: int, number: str, at) -> Column:
        return F.struct(F.unix_micros(time).alias("time"), F.lit(crawled).alias("crawled"), whole(number).alias("number"), whole(at).alias("at")).alias("place")

    def change(history_id, change_seq, variant_id, previous: str, new: str, percent: str, exists: Column) -> Column:
        return F.struct(whole(history_id).alias("history_id"), whole(change_seq).alias("change_seq"), whole(variant_id).alias("variant_id"),
                        "variant_external_id", F.col(previous).alias("previous_price"), F.col(new).alias("new_price"),
                        F.col(percent).alias("change_percent"), exists.alias("exists")).alias("change")

    stored = t.live("price_histories").where("created_at is not null").join(variants, "variant_id", "left").select(
        "product_id", place("created_at", 0, "id", 0),
        change("id", None, "variant_id", "previous_price", "new_price", "change_percent", F.col("variant_external_id").isNotNull()))
    products = t.live("products").select(F.col("id").alias("product_id"), F.col("external_id").alias("product_external_id"))
    crawled = history.where("kind = 'price'").join(products, "product_external_id").select(
        "product_id", place("fetched_at", 1, "seq", "place"), change(None, "seq", None, "previous_value", "new_value", "change", F.lit(True)))
    return stored.unionByName(crawled)


def alert_replay_job(spark: SparkSession, location: str) -> DataFrame:
    """Replay alert firing over the ingested history: each update sees the
    product's ten newest changes, and the alerts, as of its own time.

    Changes and new variants that only crawls found take the ids that the catalog merge gives them."""
    t = Tables(spark, location)
    # Copies of a fetch are dropped inside the change walk; no separate shuffle.
    docs = payloads.product_documents(t.raw("product_pages"), dedupe=False).select(
        "seq", "fetched_at", "external_id", "installment_count", "variants")
    stored = changes.stored_pairs(t.live("products"), t.live("variants"))
    # An update comes after all changes of its time.
    place = F.struct(F.unix_micros("t").alias("time"), F.lit(2).alias("crawled"), F.lit(0).cast("long").alias("number"), F.lit(0).cast("long").alias("at"))
    updates = firing.newest_as_of(price_changes_in_order(t, changes.change_history(docs, stored)), numbered_updates(t).withColumn("place", place))
    fired = firing.fired_changes(updates.drop("place"), all_alerts(t), deletions(t))
    ids = stored.select("product_id", "variant_external_id", F.col("variant_id").alias("_stored"))
    names = t.live("products").select(F.col("id").alias("product_id"), F.col("external_id").alias("product_external_id"))
    found = fired.withColumn("variant_external_id", F.col("change.variant_external_id")).join(ids, ["product_id", "variant_external_id"], "left").join(names, "product_id")
    pair = ["product_external_id", "variant_external_id"]
    change = F.col("change").withField("variant_id", F.coalesce("change.variant_id", "_stored", hashed_id("variant", *pair))).withField(
        "history_id", F.coalesce("change.history_id", hashed_id("price_change", "change.change_seq", *pair)))
    return _messages(found.withColumn("change", change), t)


def crawl_to_inbox_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The whole monitor over a crawl: fetched product documents in, notifications out.

    Every accepted fetch of a stored product is one update.  It sees the ten
    newest price changes up to its own, and the alerts that exist at its time.
    With ``output``, all results are written there: decoded documents with the
    rejected ones in a folder of their own, the merged products and variants,
    the changes, one update message per saved document, and the new unread
    notifications, which readers of the inbox take together with the stored ones.
    """
    t = Tables(spark, location)
    decoded = payloads.decoded_documents(t.raw("product_pages"))
    decoded = publish_split(decoded, f"{output}/decoded") if output else checkpointed(decoded)
    docs = payloads.accepted_documents(decoded)
    stored = changes.stored_pairs(t.live("products"), t.live("variants"))
    history = changes.change_history(docs, stored)
    if output:
        publish(changes.upsert_products(t.all("products"), docs), f"{output}/products")
        publish(changes.upsert_variants(stored, docs), f"{output}/variants")
        history = spark.read.schema(history.schema).parquet(publish(history, f"{output}/histories", "kind"))
        deleted = t.all("products").where("deleted_at is not null").select("external_id")
        saved = docs.join(deleted, "external_id", "left_anti")
        topics.write_topic(changes.product_update_value(changes.product_update_events(saved)), PRODUCT_UPDATES, path=f"{output}/{PRODUCT_UPDATES}")
    products = t.live("products").select(F.col("id").alias("product_id"), "external_id")
    last = F.lit((1 << 63) - 1)
    updates = docs.join(products, "external_id").select(
        "product_id", F.col("fetched_at").alias("t"), F.col("seq").alias("number"), F.lit("").alias("name"), F.col("name").alias("product_name"),
        F.struct(F.unix_micros("fetched_at").alias("time"), F.lit(1).alias("crawled"), F.col("seq").alias("number"), last.alias("at")).alias("place"))
    updates = firing.newest_as_of(price_changes_in_order(t, history), updates)
    fired = firing.fired_changes(updates.drop("place"), all_alerts(t), deletions(t))
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    text = price_drop_text("product_name", zero(F.col("change.new_price")), zero(F.col("change.previous_price")), zero(-F.col("change.change_percent")))
    rows = fired.select(
        F.col("number").alias("seq"), "user_id", "product_id", "change.variant_external_id", "change.history_id", "change.change_seq",
        text.alias("message"), F.col("t").alias("delivered_at"))
    rows = notifications.connected(rows, t.raw("connections")).withColumnRenamed("connected", "delivered_live")
    if output:
        made = hashed_id("crawl_notification", "seq", "user_id", "variant_external_id", "history_id", "change_seq")
        inbox = rows.select(made.alias("id"), F.lit(False).alias("is_read"), "*")
        return spark.read.schema(inbox.schema).parquet(publish(inbox, f"{output}/notifications")).select(*rows.columns)
    return rows


def crawl_to_inbox_run(spark: SparkSession, location: str) -> DataFrame:
    return crawl_to_inbox_job(spark, location, fresh_dir(spark, "crawl_to_inbox"))
