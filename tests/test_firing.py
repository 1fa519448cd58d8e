"""Alerts over time against a plain replay, event by event."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import firing
from shelfwatch.plans import alert_jobs, ingest_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.sources import payloads

DAY = dt.timedelta(hours=24)
T0 = dt.datetime(2025, 6, 1)


def replay(updates: list[tuple], alerts: list, deletes: list) -> set[tuple]:
    """Fired (number, name, user, product, change); an update is (t, number, name, product, changes) and
    a change (percent, exists, what it is reported as)."""
    events = [((T0.replace(year=1), 0, a.alert_k1, ""), "make", a) if a.alert_kind == 0
              else ((T0 + dt.timedelta(microseconds=a.alert_k1 - 1748736000000000), 1, 0, a.alert_k2), "make", a) for a in alerts]
    events += [((d.received_at, 2, 0, d.request_id), "drop", d) for d in deletes]
    events += [((u[0], 3, u[1], u[2]), "update", u) for u in updates]
    held, fired = defaultdict(lambda: defaultdict(list)), set()
    for _, what, event in sorted(events, key=lambda e: e[0]):
        if what == "make":
            held[event.product_id][event.user_id].append([event.discount_percent, None])
        elif what == "drop":
            del held[event.product_id][event.user_id][:1]
        else:
            t, number, name, product, changes = event
            for user, own in held[product].items():
                for threshold, stamp in own:
                    found = [c[2] for c in changes if c[1] and c[0] is not None and c[0] <= -threshold]
                    if found and (stamp is None or t - stamp > DAY):
                        fired |= {(number, name, user, product, change) for change in found}
                        for alert in own:
                            alert[1] = t
                        break
    return fired


def test_made_up_alerts_fire_as_in_a_replay(spark, monkeypatch):
    draw = random.Random(4)
    hours = lambda: T0 + dt.timedelta(hours=draw.choice([0, 5, 24, 30, 48]) + draw.randint(0, 100))
    micros = lambda t: int((t - T0).total_seconds()) * 1_000_000 + 1748736000000000
    schema = ("source string, source_id string, user_id long, product_id long, variant_id long, discount_percent double, "
              "alert_kind int, alert_k1 long, alert_k2 string")
    people, products = [1, 2, 3, 4, None], [1, 2, 3]
    rows = [("favorite", str(k), draw.choice(people), draw.choice(products), 0, 10.0, 0, k, "") for k in range(12)]
    rows += [("request", f"r{k}", draw.choice(people), draw.choice(products), 0, draw.choice([5.0, 10.0, 30.0]), 1, micros(hours()), f"r{k}") for k in range(60)]
    alerts = spark.createDataFrame(rows, schema)
    deletes = spark.createDataFrame([(f"d{k}", hours(), draw.choice(people), draw.choice(products)) for k in range(30)],
                                    "request_id string, received_at timestamp, user_id long, product_id long")
    updates = []
    for k in range(250):
        changes = [(draw.choice([-40.0, -12.0, -10.0, -5.0, 3.0, None]), draw.random() < 0.8, c) for c in range(draw.randint(0, 3))]
        updates.append((hours(), k % 100, str(k // 100), draw.choice([*products, 9]), changes))
    df = spark.createDataFrame(updates, "t timestamp, number long, name string, product_id long, "
                                        "recent array<struct<change_percent: double, exists: boolean, id: long>>")
    expected = replay(updates, alerts.collect(), deletes.collect())
    assert len(expected) > 50
    for size in (50_000, 3):  # products split by user, too
        monkeypatch.setattr(firing, "ALERTS_PER_TASK", size)
        found = firing.fired_changes(df, alerts, deletes).collect()
        assert {(r.number, r.name, r.user_id, r.product_id, r.change.id) for r in found} == expected and len(found) == len(expected)


def test_newest_changes_as_of_each_update(spark):
    draw = random.Random(11)
    place = "struct<time: long, kind: int, number: long>"
    hour = lambda: draw.choice([0, 1, 30, 31, 80, 200]) * 3_600_000_000 + draw.randint(0, 3)
    changes = [(p, (hour(), draw.randint(0, 1), k), k) for k in range(200) for p in [draw.randint(0, 3)]]
    updates = [(p, (hour(), draw.choice([0, 1, 2]), draw.randint(0, 200)), k) for k in range(60) for p in [draw.randint(0, 4)]]
    found = firing.newest_as_of(spark.createDataFrame(changes, f"product_id long, place {place}, change long"),
                                spark.createDataFrame(updates, f"product_id long, place {place}, k long")).collect()
    earlier = lambda p, at: [c for _, c in sorted(((b, c) for q, b, c in changes if q == p and b <= at), reverse=True)][:10]
    assert {r.k: r.recent for r in found} == {k: earlier(p, at) for p, at, k in updates}


def stored_changes(t: Tables) -> dict[int, list[tuple]]:
    """(place, percent, exists, (id, None, variant)) of each product's live changes that have a time."""
    variants = {v.id: v.external_id for v in t.live("variants").collect()}
    found = defaultdict(list)
    for h in t.live("price_histories").collect():
        if h.created_at is not None:
            found[h.product_id].append(((h.created_at, 0, h.id, 0), h.change_percent, h.variant_id in variants, (h.id, None, variants.get(h.variant_id)), h))
    return found


def crawled_changes(spark, t: Tables, location: str, found: dict) -> dict[int, list[tuple]]:
    ids = {p.external_id: p.id for p in t.live("products").collect()}
    places = {(d.seq, v.id): k for d in payloads.product_documents(t.raw("product_pages")).select("seq", "variants").collect() for k, v in enumerate(d.variants)}
    for c in ingest_jobs.change_history_job(spark, location).where("kind = 'price'").collect():
        if c.product_external_id in ids:
            at = (c.fetched_at, 1, c.seq, places[c.seq, c.variant_external_id])
            found[ids[c.product_external_id]].append((at, c.change, True, (None, c.seq, c.variant_external_id), c))
    return found


def newest(changes: list[tuple], at: tuple) -> list[tuple]:
    return [c[1:4] for c in sorted((c for c in changes if c[0] <= at), key=lambda c: c[0], reverse=True)[:10]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_crawl_gives_the_notifications_of_a_replay(spark, data_root, folder, scratch):
    location = f"{data_root}/{folder}"
    t = Tables(spark, location)
    alerts, deletes = alert_jobs.all_alerts(t).collect(), alert_jobs.deletions(t).collect()
    found = crawled_changes(spark, t, location, stored_changes(t))
    ids = {p.external_id: p.id for p in t.live("products").collect()}
    docs = payloads.product_documents(t.raw("product_pages")).select("seq", "fetched_at", "external_id", "name").collect()
    updates = [(d.fetched_at, d.seq, "", ids[d.external_id], newest(found[ids[d.external_id]], (d.fetched_at, 1, d.seq, 1 << 60)))
               for d in docs if d.external_id in ids]
    expected = replay(updates, alerts, deletes)
    rows = alert_jobs.crawl_to_inbox_job(spark, location, scratch).collect()
    assert {(r.seq, "", r.user_id, r.product_id, (r.history_id, r.change_seq, r.variant_external_id)) for r in rows} == expected
    assert len(rows) == len(expected) > 0
    sessions = defaultdict(list)
    for c in t.raw("connections").collect():
        sessions[c.user_id].append((c.connected_at, c.disconnected_at or dt.datetime.max))
    fetched = {d.seq: d for d in docs}
    values = {(p, c[3]): c[4] for p, changes in found.items() for c in changes}
    for r in rows:
        assert r.delivered_at == fetched[r.seq].fetched_at
        assert r.delivered_live == any(a <= r.delivered_at < b for a, b in sessions[r.user_id])
        change = values[r.product_id, (r.history_id, r.change_seq, r.variant_external_id)]
        old, new, percent = (change.previous_price, change.new_price, change.change_percent) if r.history_id else (change.previous_value, change.new_value, change.change)
        assert r.message == f"Price drop alert: {fetched[r.seq].name} is now {new or 0:.2f} (was {old or 0:.2f}, {-percent:.1f}% discount)"
    inbox = spark.read.parquet(f"{scratch}/notifications")
    assert inbox.where("not is_read").select("id").distinct().count() == len(rows)
    deleted = {p.external_id for p in t.all("products").where("deleted_at is not null").collect()}
    assert spark.read.parquet(f"{scratch}/product-updates").count() == sum(d.external_id not in deleted for d in docs)
    assert spark.read.parquet(f"{scratch}/decoded").where("not accepted and reason is not null").count() > 0
    assert spark.read.parquet(f"{scratch}/products").count() == ingest_jobs.upsert_products_job(spark, location).count()
    assert spark.read.parquet(f"{scratch}/histories").count() == ingest_jobs.change_history_job(spark, location).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updates_fire_alerts_as_in_a_replay(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    t = Tables(spark, location)
    alerts, deletes = alert_jobs.all_alerts(t).collect(), alert_jobs.deletions(t).collect()
    updates = alert_jobs.resolved_updates(t).where("t is not null").collect()
    latest = defaultdict(list)
    variants = {v.id for v in t.live("variants").collect()}
    for h in t.live("price_histories").orderBy(F.desc_nulls_last("created_at"), F.desc("id")).collect():
        latest[h.product_id].append((h.change_percent, h.variant_id in variants, h.id))
    expected = replay([(u.t, u.offset, str(u.partition), u.product_id, latest[u.product_id][:10]) for u in updates], alerts, deletes)
    rows = alert_jobs.alert_flow_job(spark, location).collect()
    assert {(r.offset, str(r.partition), r.user_id, r.product_id, r.history_id) for r in rows} == expected
    assert len(rows) == len(expected) > 0

    found = crawled_changes(spark, t, location, stored_changes(t))
    expected = replay([(u.t, u.offset, str(u.partition), u.product_id, newest(found[u.product_id], (u.t, 2, 0, 0))) for u in updates], alerts, deletes)
    rows = alert_jobs.alert_replay_job(spark, location).collect()
    assert len(rows) == len(expected) > 0
    stored = {(u, n, user, p, c[0]) for u, n, user, p, c in expected if c[0] is not None}
    assert stored <= {(r.offset, str(r.partition), r.user_id, r.product_id, r.history_id) for r in rows}
