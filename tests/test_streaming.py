"""Arrival-ordered jobs on a small made-up feed, including a row whose load time cannot be read."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewatch.operators.rules import rule_params
from tidewatch.sources.tables import read_feed_table
from tidewatch.streaming import arrivals
from tidewatch.streaming.batches import reduce_feed

RAW_COLUMNS = ("transaction_id string, account_id string, counterparty_id string, counterparty_name string, "
               "counterparty_country string, amount string, currency string, channel string, direction string, "
               "transaction_timestamp string, source_system string, load_timestamp string")


def feed(spark):
    # Made-up rows: T2 is late (its batch watermark is past it); T3 has an unreadable load time.
    rows = [
        ("T1", "A", "C", "n", "US", "12000.00", "USD", "CASH", "debit", "2025-01-10 10:00:00", "S", "2025-01-11 02:00:00"),
        ("T4", "A", "C", "n", "US", "50.00", "USD", "CASH", "debit", "2025-01-20 10:00:00", "S", "2025-01-21 02:00:00"),
        ("T2", "A", "C", "n", "US", "100.00", "USD", "CASH", "debit", "2025-01-11 09:00:00", "S", "2025-01-22 02:00:00"),
        ("T3", "A", "C", "n", "US", "15000.00", "USD", "CASH", "debit", "2025-01-20 11:00:00", "S", "garbage"),
        ("T1", "A", "C", "n", "US", "13000.00", "USD", "CASH", "debit", "2025-01-10 10:00:00", "S", "2025-01-15 02:00:00"),
    ]
    return arrivals.arrivals(spark.createDataFrame(rows, RAW_COLUMNS))


def test_threshold_alerts_keep_first_arrival(spark):
    params = rule_params(spark.createDataFrame([("R4", "ctr", "ctr_threshold", '{"min_amt":10000}', None)],
                                               "rule_id string, rule_name string, rule_type string, "
                                               "threshold_params string, effective_date string"))
    got = sorted((r.transaction_id, r.amount_usd) for r in arrivals.threshold_alerts(arrivals.first_threshold_hits(feed(spark), params)).collect())
    assert got == [("T1", Decimal("12000.00")), ("T3", Decimal("15000.00"))]


def test_late_rows_are_dropped_and_unreadable_load_times_come_last(spark):
    got = {r.transaction_id: (r.txn_count_velocity_7day, r.rolling_7day_txn_sum)
           for r in arrivals.streaming_rolling_velocity(feed(spark)).collect()}
    # T2 arrives after T4 moved the watermark to 2025-01-13 10:00, so it is late and dropped.
    assert "T2" not in got
    assert got["T4"] == (1, Decimal("50.00"))
    assert got["T3"] == (2, Decimal("15050.00"))


def test_stopped_streams_go_on_without_loss_or_repeat(spark, data_dir):
    """The feed lands as six files; the job stops in its third batch, restarts, and the last files come later."""
    source = os.path.join(data_dir, "sf0.001")
    landing, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("landing-", "stream-"))
    raw = spark.read.parquet(f"{source}/raw_transactions.parquet").withColumn("_part", F.pmod(F.hash("load_timestamp"), F.lit(6)))
    accounts = spark.read.parquet(f"{source}/raw_account.parquet")
    params = rule_params(read_feed_table(spark, source, "raw_rule"))

    def land(numbers):
        for i in numbers:
            raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/raw_transactions-{i}.parquet")

    calls = []

    def hits(batch):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped by the test")
        return arrivals.first_threshold_hits(arrivals.arrivals(batch), params)

    parts = {
        "versions": arrivals.last_versions,
        "hits": hits,
        "defects": lambda batch: arrivals.defect_counts(arrivals.arrivals(batch), accounts),
        "first_dates": lambda batch: arrivals.first_load_dates(arrivals.arrivals(batch)),
    }
    land(range(4))
    with pytest.raises(Exception, match="stopped by the test"):
        reduce_feed(spark, landing, root, parts, files_per_batch=1)
    reduce_feed(spark, landing, root, parts, files_per_batch=1)
    land(range(4, 6))
    found = reduce_feed(spark, landing, root, parts, files_per_batch=1)
    assert len(os.listdir(f"{root}/hits")) == 6

    whole = read_feed_table(spark, source, "raw_transactions")
    rows = arrivals.arrivals(whole)

    def same(one, other):
        return sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)

    assert same(arrivals.latest_versions(found["versions"]), arrivals.latest_versions(arrivals.last_versions(whole)))
    assert same(arrivals.threshold_alerts(found["hits"]), arrivals.threshold_alerts(arrivals.first_threshold_hits(rows, params)))
    assert same(arrivals.feed_quality_counts(found["defects"], found["first_dates"]),
                arrivals.feed_quality_counts(arrivals.defect_counts(rows, accounts), arrivals.first_load_dates(rows)))


def test_files_are_not_sorted_where_they_are_read(spark):
    rows = spark.createDataFrame([("T1", "2026-01-01 00:00:00")], "transaction_id string, load_timestamp string")
    plan = arrivals.last_versions(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]
