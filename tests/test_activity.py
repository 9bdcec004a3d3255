"""Sessions and rolling counts of active parties, from summaries that late batches add to."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.duck import duck_rows
from tidewatch.expected_sql import expected_sql
from tidewatch.operators import activity
from tidewatch.sources.tables import read_feed_table
from tidewatch.streaming.batches import reduce_feed

COLUMNS = "account_id string, counterparty_id string, amount string, direction string, transaction_timestamp string"


def spans(spark, *rows):
    """Made-up transactions of account A: (time, direction, amount)."""
    return activity.activity_spans(spark.createDataFrame([("A", None, a, d, t) for t, d, a in rows], COLUMNS))


def sessions(rows):
    return sorted((str(r.session_start), str(r.session_end), r.txn_count, r.credit_amount_usd, r.debit_amount_usd)
                  for r in activity.activity_sessions(rows).collect())


def test_late_row_joins_two_sessions(spark):
    first = spans(spark, ("2025-01-01 00:00:00", "credit", "5.00"), ("2025-01-07 00:00:00", " Debit", "2.00"), ("x", "debit", "9"))
    assert [s[2] for s in sessions(first)] == [1, 1]
    late = spans(spark, ("2025-01-04 00:00:00", "debit", "many"))
    assert sessions(first.unionAll(late)) == [("2025-01-01 00:00:00", "2025-01-07 00:00:00", 3, Decimal("5.00"), Decimal("2.00"))]


def test_pause_of_72_hours_is_within_a_session(spark):
    rows = spans(spark, ("2025-01-01 10:00:00", "credit", "1"), ("2025-01-04 10:00:00", "credit", "1"),
                 ("2025-01-07 10:00:01", "credit", "1"))
    assert [s[2] for s in sessions(rows)] == [2, 1]
    assert sessions(rows.limit(0)) == []


def test_batches_in_any_order_give_the_same_results(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    landing, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("landing-", "stream-"))
    raw = spark.read.parquet(f"{source}/raw_transactions.parquet").withColumn("_part", F.pmod(F.hash("transaction_id"), F.lit(3)))
    parts = {"spans": activity.activity_spans, "days": activity.day_summaries}
    for i in (2, 0, 1):
        raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/raw_transactions-{i}.parquet")
        found = reduce_feed(spark, landing, root, parts)
    assert len(os.listdir(f"{root}/spans")) == 3
    whole = read_feed_table(spark, source, "raw_transactions")
    assert sessions(found["spans"]) == sessions(activity.activity_spans(whole))
    days = activity.merge_days(found["days"])
    assert days.count() == days.select("transaction_date").distinct().count()


def test_rolling_counts_are_near_exact_ones(spark, small_dir):
    days = activity.merge_days(activity.day_summaries(read_feed_table(spark, small_dir, "raw_transactions")))
    got = {r.transaction_date: tuple(r)[1:] for r in activity.rolling_active_parties(days).collect()}
    _, rows = duck_rows(expected_sql("rolling_active_parties"), small_dir)
    assert got.keys() == {r[0] for r in rows}
    for day, txns, *parties in rows:
        assert got[day][0] == txns
        assert all(abs(g - e) <= (0.03 * e if e >= 100 else 0) for g, e in zip(got[day][1:], parties))


def test_rolling_error_with_many_parties(spark):
    # Made-up traffic: 40,000 accounts over 40 days, each active on two days 20 days apart.
    day = F.date_format(F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 40).cast("int")), "yyyy-MM-dd 00:00:00")
    raw = spark.range(80_000).select((F.floor(F.col("id") / 40) * 20 + F.col("id") % 20).cast("string").alias("account_id"),
                                     F.lit(None).cast("string").alias("counterparty_id"), day.alias("transaction_timestamp"))
    last = activity.rolling_active_parties(activity.day_summaries(raw)).orderBy(F.desc("transaction_date")).first()
    assert last.txn_count == 60_000 and abs(last.approx_accounts - 40_000) < 1_200 and last.approx_counterparties == 0
