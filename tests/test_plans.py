"""Plan checks: batch jobs stay in the JVM and read only what they need."""

from __future__ import annotations

import io
import contextlib

import pytest

from shelfwatch.plans import (
    alert_jobs,
    analytics_jobs,
)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "MapInArrow")

# Alerts that come and go fire one after the other, which no built-in operator can state.
ORDERED_JOBS = {"alert_jobs.alert_flow_job", "alert_jobs.alert_replay_job", "alert_jobs.crawl_to_inbox_job"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(analytics_jobs.price_drop_anomalies_job(spark, sf001))
    assert "LessThan(change_percent,-30.0)" in plan
    assert "ReadSchema: struct<created_at:timestamp,product_id:bigint,change_percent:double>" in plan


def test_top_n_per_key_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(alert_jobs.recent_price_changes_job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_partition_sizing():
    from shelfwatch.session import partitions_for

    assert partitions_for(0, 8) == 16
    assert partitions_for(100 * 1024 ** 4, 8000) == 409600


BOUNDED = ("TakeOrderedAndProject", "GlobalLimit", "LocalLimit", "CollectLimit", "HashAggregate",
           "SortAggregate", "ObjectHashAggregate", "LocalTableScan")
PASS_THROUGH = ("Project", "Sort", "Exchange", "Filter", "WholeStageCodegen", "InputAdapter", "AQEShuffleRead",
                "ShuffleQueryStage", "Window")


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _bounded_below(node) -> bool:
    name = node.nodeName()
    if name.startswith(BOUNDED):
        return True
    if name.startswith(PASS_THROUGH):
        return all(_bounded_below(c) for c in _children(node))
    return False


def _unbounded_global_windows(node) -> list[str]:
    found = []
    if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
        if not all(_bounded_below(c) for c in _children(node)):
            found.append(node.toString()[:200])
    for child in _children(node):
        found += _unbounded_global_windows(child)
    return found


def test_the_window_check_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_global_windows(bad._jdf.queryExecution().sparkPlan())
    good = spark.range(100).orderBy("id").limit(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert not _unbounded_global_windows(good._jdf.queryExecution().sparkPlan())
