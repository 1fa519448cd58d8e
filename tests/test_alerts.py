"""Alert rules: thresholds, the newest ten, deletions and the cooldown."""

from __future__ import annotations

import datetime as dt
from shelfwatch.plans import alert_jobs
from shelfwatch.plans.context import Tables

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _hours(h):
    return T0 + dt.timedelta(hours=h)


def _alerts(spark, rows):
    return spark.createDataFrame(rows, "source string, source_id string, user_id bigint, product_id bigint, "
                                       "variant_id bigint, discount_percent double, alert_kind int, alert_k1 bigint, "
                                       "alert_k2 string")


def _recent(spark, rows):
    return spark.createDataFrame(
        [(p, h, v, old, new, ((new - old) / old) * 100, T0, r) for p, h, v, old, new, r in rows],
        "product_id bigint, history_id bigint, variant_id bigint, previous_price double, new_price double, "
        "change_percent double, created_at timestamp, rank int")


def _variants(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def _updates(spark, rows):
    return spark.createDataFrame([(0, o, p, t) for o, p, t in rows],
                                 "partition int, offset bigint, product_id bigint, t timestamp")


def test_alert_table_numbers_all_alerts_in_order(spark, sf001):
    t = Tables(spark, sf001)
    table = alert_jobs.alert_table_build_job(spark, sf001).collect()
    everything = alert_jobs.all_alerts(t).collect()
    order = sorted(everything, key=lambda r: (r.alert_kind, r.alert_k1, r.alert_k2))
    place = {(r.source, r.source_id): i + 1 for i, r in enumerate(order)}
    assert table and all(place[(r.source, r.source_id)] == r.seq for r in table)
    remaining = alert_jobs.remaining_alerts(t).count()
    assert len(table) == remaining


def test_events_carry_the_actual_drop(spark, sf001):
    rows = alert_jobs.price_drop_events_job(spark, sf001).limit(50).collect()
    for r in rows:
        assert r.key == f"price-drop-{r.user_id}-{r.product_id}"
        assert r.discount_percent == -((r.new_price - r.previous_price) / r.previous_price) * 100 or \
            r.previous_price == 0


def _fold_model(rows):
    out, by = set(), {}
    for k, o, t in rows:
        by.setdefault(k, []).append((t, o))
    for k, v in by.items():
        stamp = None
        for t, o in sorted(v):
            if stamp is None or (t - stamp) > dt.timedelta(hours=24):
                out.add((k, o))
                stamp = t
    return out


def test_matches_without_a_user_fire_too(spark, odd):
    from shelfwatch.plans import alert_jobs

    matched = alert_jobs.match_alerts_job(spark, odd).where("user_id is null").count()
    fired = alert_jobs.apply_cooldown_job(spark, odd).where("user_id is null").count()
    assert matched > 0 and 0 < fired <= matched
