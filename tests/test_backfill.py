"""Backfilling deliveries of several layouts: stops, repeated offers and reconciliation."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewatch.sources.tables import FEED_COLUMNS
from tidewatch.streaming.backfill import backfilled, land_deliveries, reconcile_loads

FEED = "raw_transactions"


def transactions(spark, day: int, amounts: list[str | None]):
    """Made-up transactions that were loaded on one day of January 2025."""
    values = {"account_id": "A", "load_timestamp": f"2025-01-{day:02d} 02:00:00", "currency": "N/A"}
    rows = [tuple({**values, "transaction_id": f"T{day}-{i}", "amount": amount}.get(c) for c in FEED_COLUMNS[FEED])
            for i, amount in enumerate(amounts)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS[FEED]))


@pytest.fixture
def offer(spark):
    """Three deliveries: a folder of files, a single old file with reordered columns, and a folder of repeated rows."""
    root = tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    days = {1: transactions(spark, 1, ["1.00", "2.50", None, "x"]), 2: transactions(spark, 2, ["4.00"]),
            3: transactions(spark, 3, ["7.00"]).unionAll(transactions(spark, 3, ["7.00"]))}
    days[1].repartition(3).write.parquet(f"{root}/in/2025-01-01")
    days[2].select(*reversed(FEED_COLUMNS[FEED])).coalesce(1).write.parquet(f"{root}/made")
    (part,) = [n for n in os.listdir(f"{root}/made") if n.startswith("part-")]
    os.utime(f"{root}/made/{part}", (1_500_000_000, 1_500_000_000))
    os.link(f"{root}/made/{part}", f"{root}/in/day two+%2B.parquet")
    days[3].write.parquet(f"{root}/in/2025-01-03")
    return root, days[1].unionAll(days[2]).unionAll(days[3])


def land(spark, folder, root, **options):
    return list(land_deliveries(spark, folder, FEED, f"{root}/landed", **options))


def test_each_delivery_lands_once_in_spite_of_stops(spark, offer):
    root, sent = offer
    steps = land_deliveries(spark, f"{root}/in", FEED, f"{root}/landed", per_batch=1)
    for _ in range(3):
        next(steps)
    steps.close()
    assert backfilled(spark, FEED, f"{root}/landed").count() < 7
    land(spark, f"{root}/in", root, per_batch=1)
    landed = backfilled(spark, FEED, f"{root}/landed")
    assert landed.count() == 7 and landed.where("currency IS NOT NULL").count() == 0
    assert land(spark, f"{root}/in", root) == []
    got = {str(r.load_date): tuple(r)[1:] for r in reconcile_loads(sent, landed).collect()}
    assert got == {"2025-01-01": (4, 4, Decimal("3.50"), Decimal("3.50"), True),
                   "2025-01-02": (1, 1, Decimal("4.00"), Decimal("4.00"), True),
                   "2025-01-03": (2, 2, Decimal("14.00"), Decimal("14.00"), True)}


def test_same_rows_under_other_names_and_in_other_files_land_once(spark, offer):
    root, sent = offer
    land(spark, f"{root}/in", root)
    again = sent.where(F.col("load_timestamp").startswith("2025-01-01"))
    again.coalesce(1).write.parquet(f"{root}/more/a")
    again.repartition(4).write.parquet(f"{root}/more/b")
    transactions(spark, 4, ["9.00"]).write.parquet(f"{root}/more/c")
    transactions(spark, 4, ["9.00"]).write.parquet(f"{root}/more/d")
    transactions(spark, 5, []).write.parquet(f"{root}/more/empty")
    land(spark, f"{root}/more", root)
    landed = backfilled(spark, FEED, f"{root}/landed")
    assert landed.count() == 8 and landed.where("transaction_id = 'T4-0'").count() == 1


def test_lost_and_repeated_rows_show(spark):
    sent = transactions(spark, 1, ["1.00", "2.00"])
    lost = reconcile_loads(sent, sent.limit(1)).first()
    assert (lost.delivered_rows, lost.landed_rows, lost.is_reconciled) == (2, 1, False)
    assert not reconcile_loads(sent, sent.unionAll(sent)).first().is_reconciled
    assert reconcile_loads(sent.limit(0), sent).first().delivered_amount_usd == 0
