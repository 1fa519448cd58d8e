"""Answering logged requests, and the report of rejected inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwatch.operators import routes
from shelfwatch.plans import route_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.sources import payloads, topics


def test_query_parameters_follow_the_route_rules(spark):
    qs = [("a", "user_id=4&page=-2&limit=0"), ("b", "page=3&user_id=7&limit=50"), ("c", "limit=101"),
          ("d", "user_id=x1"), ("e", "user_id=4294967296"), ("f", None), ("g", "user_id=5&page=2&limit=100")]
    reqs = spark.createDataFrame([(r, None, q) for r, q in qs], "request_id string, received_at timestamp, query string")
    got = {r.request_id: (r.user_id, r.page, r.limit, r.first_offset, r.status)
           for r in routes.notification_page_params(reqs).collect()}
    assert got["a"] == (4, 1, 20, 0, "ok")
    assert got["b"] == (7, 3, 50, 100, "ok")
    assert got["c"][4] == "invalid_user" and got["d"][4] == "invalid_user" and got["e"][4] == "invalid_user"
    assert got["f"][4] == "invalid_user"
    assert got["g"] == (5, 2, 100, 100, "ok")


def test_pages_cross_block_boundaries(spark):
    # Made-up inbox of 250 rows for one user.
    rows = [(i, 1, i % 7, "m", False, None) for i in range(1, 251)]
    positioned = spark.createDataFrame(
        [(i, u, p, m, r, d, 251 - i, 250) for i, u, p, m, r, d in rows],
        "id bigint, user_id bigint, product_id bigint, message string, is_read boolean, delivered_at timestamp, "
        "position int, total bigint")
    params = spark.createDataFrame([("r", 1, 2, 60, 60, "ok")], "request_id string, user_id bigint, page bigint, "
                                   "limit bigint, first_offset bigint, status string")
    got = sorted(r.position for r in routes.notification_pages(params, positioned).collect())
    assert got == list(range(61, 121))


def test_quarantine_report_counts_every_rejection(spark, sf001):
    t = Tables(spark, sf001)
    report = {(r.source, r.reason): r.rows for r in route_jobs.quarantine_report_job(spark, sf001).collect()}
    pages = t.raw("product_pages")
    accepted = payloads.parse_products(pages).count()
    assert sum(v for (s, _), v in report.items() if s == "product_pages") == \
        pages.select("seq").distinct().count() - accepted
    decoded = topics.decode_messages(t.raw("topic_records")).where(F.col("status") == "rejected")
    for topic, n in ((r.topic, r["count"]) for r in decoded.groupBy("topic").count().collect()):
        assert report[(topic, "malformed")] == n
