"""Repeated rows of the change logs, on a made-up log and on the stored ones."""

from __future__ import annotations

import os
from itertools import groupby

import pytest

from shelfwatch.operators.history import collapse_repeats
from shelfwatch.plans import analytics_jobs, history_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.plans.history_jobs import clean_change_logs_job
from tests.compare import rows_of_spark


def test_runs_of_one_variant(spark):
    rows = [(1, 5, 1, 10, 9), (2, 5, 2, 10, 9), (3, 5, 3, 9, 10), (4, 5, 4, 10, 9), (5, None, 2, 10, 9), (6, 5, 2, None, 9), (7, 5, 4, 10, 9)]
    log = spark.createDataFrame(rows, "id long, variant_id long, t int, old int, new int").selectExpr(
        "id", "1L product_id", "variant_id", "timestamp_seconds(t) created_at", "old", "new")
    found = {r.id: (r.repeats, r.last_logged_at.second) for r in collapse_repeats(log, "stock", "old", "new").collect()}
    assert found == {1: (1, 2), 3: (0, 3), 4: (1, 4), 5: (0, 2), 6: (0, 2)}


def test_stored_logs_match_a_plain_replay(spark, odd, scratch):
    log = [r for r in Tables(spark, odd).live("price_histories").collect()]
    whole = [r for r in log if None not in (r.variant_id, r.created_at, r.previous_price, r.new_price)]
    expected = {r.id: 0 for r in log if r not in whole}
    whole.sort(key=lambda r: (r.variant_id, r.created_at, r.id))
    for _, run in groupby(whole, key=lambda r: (r.variant_id, r.previous_price, r.new_price)):
        run = list(run)
        expected[run[0].id] = len(run) - 1
    found = clean_change_logs_job(spark, odd, scratch).where("kind = 'price'").collect()
    assert {r.id: r.repeats for r in found} == expected
    assert sum(r.repeats + 1 for r in found) == len(log)


@pytest.fixture(scope="module")
def by_day(spark, odd, tmp_path_factory):
    """The odd tables with their change logs stored by day."""
    folder = str(tmp_path_factory.mktemp("by_day"))
    history_jobs.store_by_day(spark, odd, folder)
    for name in ("products", "categories"):
        os.symlink(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["biggest_drops", "price_trends", "stock_trends", "price_drop_anomalies", "stock_spike_anomalies", "category_price_trends"])
def test_reports_on_the_last_days_open_only_those(spark, odd, by_day, job):
    report = getattr(analytics_jobs, f"{job}_job")
    stored = report(spark, by_day)
    scan = next(line for line in stored._jdf.queryExecution().toString().splitlines() if "FileScan" in line and "_histories" in line)
    assert "PartitionFilters: [isnotnull(day" in scan and ">=" in scan.split("PartitionFilters")[1]
    assert rows_of_spark(stored) == rows_of_spark(report(spark, odd))


def test_daily_sums_read_only_new_days_and_give_the_same_means(spark, odd, by_day, scratch):
    early = f"{scratch}/early"
    for name in ("price_histories", "stock_histories"):
        spark.read.parquet(f"{odd}/{name}.parquet").where("created_at < '2025-05-20' or created_at is null").write.parquet(f"{early}/{name}.parquet")
    history_jobs.daily_change_sums_job(spark, early, f"{scratch}/sums")
    sums = history_jobs.daily_change_sums_job(spark, by_day, f"{scratch}/sums")
    whole = history_jobs.daily_change_sums_job(spark, odd, f"{scratch}/whole")
    assert rows_of_spark(sums.select(*whole.columns)) == rows_of_spark(whole)
    logged = sum(r.changes for r in whole.collect())
    assert logged == sum(spark.read.parquet(f"{odd}/{n}.parquet").where(f"{c} is not null").count()
                         for n, c in (("price_histories", "change_percent"), ("stock_histories", "change_quantity")))
    plain = analytics_jobs.hourly_analysis_job(spark, odd)
    assert rows_of_spark(analytics_jobs.hourly_analysis_job(spark, by_day, sums=f"{scratch}/sums")) == rows_of_spark(plain)
