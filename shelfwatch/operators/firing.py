"""Which updates fire which alerts, with alerts that are created and deleted on the way.

An alert is eligible while it was never stamped, or was stamped more than the
cooldown ago.  An update fires, for each user, the first eligible alert in
alert order that has a match, and stamps all alerts that the user then has for
the product.  An alert made later has no stamp yet.

An update needs only its steepest drop to be judged, so updates travel as small
rows to the alerts of their product.  Alerts never meet updates pair by pair:
those that wait are kept by the time when their cooldown ends, and those that
are ready by their threshold, so an update touches only the alerts that it fires.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COOLDOWN_MICROS = 24 * 3_600_000_000
DAY_MICROS = 86_400_000_000

# Alerts of one product that a task keeps in memory; a product with more is split by user.
ALERTS_PER_TASK = 50_000

_DEFAULT, _REQUEST, _DELETE, _UPDATE = range(4)
_EVENTS = ["product_id", "part", "time", "kind", "number", "name", "user_id", "value"]
FIRED = "product_id long, user_id long, source string, source_id string, discount_percent double, number long, name string"


class _Alerts:
    """The alerts of some users for one product, in alert order."""

    def __init__(self, cooldown: int):
        self.cooldown = cooldown
        self.users: dict[int | None, list[list]] = {}  # each alert: threshold, stamp, source, id
        self.turn: dict[int | None, int] = {}  # the latest entry of a user in the heaps; older ones are void
        self.ready: list[tuple] = []
        self.waiting: list[tuple] = []
        self.turns = count()

    def _eligible(self, alert: list, time: int) -> bool:
        return alert[1] is None or time - alert[1] > self.cooldown

    def _place(self, user: int | None, time: int) -> None:
        alerts = self.users[user]
        turn = self.turn[user] = next(self.turns)
        thresholds = [a[0] for a in alerts if self._eligible(a, time)]
        if thresholds:
            heapq.heappush(self.ready, (min(thresholds), turn, user))
        if len(thresholds) < len(alerts):
            heapq.heappush(self.waiting, (max(a[1] for a in alerts if a[1] is not None) + self.cooldown, turn, user))

    def create(self, user: int | None, time: int, threshold: float, source: str, source_id: str) -> None:
        self.users.setdefault(user, []).append([threshold, None, source, source_id])
        self._place(user, time)

    def delete(self, user: int | None, time: int) -> None:
        if self.users.get(user):
            self.users[user].pop(0)
            self._place(user, time)

    def update(self, time: int, steepest: float) -> Iterator[tuple]:
        while self.waiting and self.waiting[0][0] < time:
            _, turn, user = heapq.heappop(self.waiting)
            if self.turn[user] == turn:
                self._place(user, time)
        while self.ready and self.ready[0][0] <= -steepest:
            _, turn, user = heapq.heappop(self.ready)
            if self.turn[user] != turn:
                continue
            alerts = self.users[user]
            threshold, _, source, source_id = next(a for a in alerts if a[0] <= -steepest and self._eligible(a, time))
            yield user, source, source_id, threshold
            for alert in alerts:
                alert[1] = time
            self._place(user, time)


def _walk(batches: Iterator[pa.RecordBatch], cooldown: int) -> Iterator[pa.RecordBatch]:
    """Events come sorted by product, part and time."""
    group, alerts, fired = None, None, []
    names = [c.split()[0] for c in FIRED.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for product, part, time, kind, number, name, user, value in zip(*(batch.column(c).to_pylist() for c in _EVENTS)):
            if (product, part) != group:
                group, alerts = (product, part), _Alerts(cooldown)
            if kind == _UPDATE:
                for owner, source, source_id, threshold in alerts.update(time, value):
                    fired.append((product, owner, source, source_id, threshold, number, name))
                    if len(fired) == 50_000:
                        yield batch_of(fired)
                        fired = []
            elif kind == _DELETE:
                alerts.delete(user, time)
            else:
                alerts.create(user, time or 0, value, "favorite" if kind == _DEFAULT else "request", str(number) if kind == _DEFAULT else name)
    if fired:
        yield batch_of(fired)


def fired_alerts(updates: DataFrame, alerts: DataFrame, deletes: DataFrame, cooldown_micros: int = COOLDOWN_MICROS) -> DataFrame:
    """One row per update and user that it fires for, with the alert and its threshold.

    ``updates`` has ``product_id``, ``t``, ``number``, ``name`` and ``steepest``, the
    lowest percent among the changes that it may report; they run by ``t``,
    ``number`` and ``name``.  ``alerts`` are in the form of ``alert_list``: default
    alerts exist from the start, requested ones from their request on.  Each
    delete request removes the first alert of its user and product, if there is one.
    """
    parts = alerts.groupBy("product_id").agg(F.ceil(F.count(F.lit(1)) / ALERTS_PER_TASK).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64("user_id"), F.col("_parts")).cast("int")
    default = F.col("alert_kind") == 0
    made = alerts.join(parts, "product_id").select(
        "product_id", part.alias("part"), F.when(~default, F.col("alert_k1")).alias("time"),
        F.when(default, _DEFAULT).otherwise(_REQUEST).alias("kind"), F.col("alert_k1").alias("number"), F.col("alert_k2").alias("name"),
        "user_id", F.col("discount_percent").alias("value"))
    gone = deletes.join(parts, "product_id").select(
        "product_id", part.alias("part"), F.unix_micros("received_at").alias("time"), F.lit(_DELETE).alias("kind"),
        F.lit(0).cast("long").alias("number"), F.col("request_id").alias("name"), "user_id", F.lit(None).cast("double").alias("value"))
    met = updates.where("t is not null and steepest is not null").join(parts, "product_id").select(
        "product_id", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"), F.unix_micros("t").alias("time"),
        F.lit(_UPDATE).alias("kind"), "number", "name", F.lit(None).cast("long").alias("user_id"), F.col("steepest").alias("value"))
    events = made.unionByName(gone).unionByName(met).select(*_EVENTS)
    order = [F.col("time").asc_nulls_first(), "kind", "number", "name"]
    return events.repartition("product_id", "part").sortWithinPartitions("product_id", "part", *order).mapInArrow(
        lambda batches: _walk(batches, cooldown_micros), FIRED)


def fired_changes(updates: DataFrame, alerts: DataFrame, deletes: DataFrame, cooldown_micros: int = COOLDOWN_MICROS) -> DataFrame:
    """One row per fired alert and change that meets its threshold.

    ``updates`` has ``product_id``, ``t``, ``number``, ``name`` and ``recent``, an array of
    the changes that it sees.  Of these, only changes with a true ``exists`` can match."""
    steepest = F.array_min(F.transform(F.filter("recent", lambda c: c["exists"]), lambda c: c["change_percent"]))
    updates = updates.withColumn("steepest", steepest)
    fired = fired_alerts(updates, alerts, deletes, cooldown_micros)
    changes = F.filter("recent", lambda c: c["exists"] & (c["change_percent"] <= -F.col("discount_percent")))
    joined = fired.join(updates.drop("steepest"), ["product_id", "number", "name"])
    return joined.withColumn("change", F.explode(changes)).drop("recent")


def newest_as_of(changes: DataFrame, updates: DataFrame, n: int = 10) -> DataFrame:
    """Every update with ``recent``, its product's ``n`` newest changes up to then, newest first.

    ``changes`` has ``product_id``, ``place`` and ``change``; ``updates`` has
    ``product_id``, ``place`` and any other columns.  A place is a struct that begins
    with ``time`` in microseconds; the struct's order is the order of events, and
    a change counts if its place is not after the update's.

    A join of updates with earlier changes would grow with the square of a
    product's history, so it is walked day by day.  Within a day each change
    carries the ``n`` newest up to it, and each update takes those of the last
    change before it.  The rest comes from a small table of days: the ``n``
    newest changes before a day lie in the last ``n`` days that have any.
    """
    day = F.floor(F.col("place.time") / F.lit(DAY_MICROS)).alias("_day")
    hist = changes.select("product_id", day, "place", F.struct("place", "change").alias("_c"))
    asked = updates.select("product_id", day, "place", F.struct("*").alias("_update"))
    newest = lambda found: F.slice(F.reverse(F.array_sort(found)), 1, n)
    in_day = Window.partitionBy("product_id", "_day").orderBy("place")
    rolled = hist.withColumn("_within", F.collect_list("_c").over(in_day.rowsBetween(1 - n, 0))).drop("_c")
    days = rolled.groupBy("product_id", "_day").agg(F.max_by("_within", "place").alias("_last"))
    by_day = Window.partitionBy("product_id").orderBy("_day", "_asks")
    through = newest(F.flatten(F.collect_list("_last").over(Window.partitionBy("product_id").orderBy("_day").rowsBetween(1 - n, 0))))
    known = days.select("product_id", "_day", F.lit(1).alias("_asks"), through.alias("_before"))
    days_asked = asked.select("product_id", "_day", F.lit(0).alias("_asks")).distinct()
    before = F.last("_before", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    carried = known.unionByName(days_asked, allowMissingColumns=True).withColumn("_before", before).where("_asks = 0").drop("_asks")
    events = rolled.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    running = Window.partitionBy("product_id", "_day").orderBy("place", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    met = events.withColumn("_within", F.last("_within", ignorenulls=True).over(running)).where("_asks = 1")
    found = newest(F.concat(F.coalesce("_within", F.array()), F.coalesce("_before", F.array())))
    return met.join(carried, ["product_id", "_day"], "left").select("_update.*", F.transform(found, lambda c: c["change"]).alias("recent"))
