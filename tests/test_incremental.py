"""The refresh by load batches against a full rebuild, over made-up accounts with late rows, silences and missing times."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from tidewatch.operators.cleanse import enrich_transactions, type_transactions
from tidewatch.plans.incremental import REFRESH_COLUMNS, refresh
from tidewatch.sources.storage import TableStore
from tidewatch.sources.tables import FEED_COLUMNS

START = dt.datetime(2025, 1, 1)


def made_up_rows(spark):
    rng = random.Random(8)
    rows = []
    for i in range(500):
        account = rng.choice("AAAABBC") if i % 7 else f"S{i % 5}"
        time = START + dt.timedelta(days=rng.choice([rng.randrange(70), 7 * rng.randrange(10)]), hours=rng.choice([0, 0, 9]))
        loaded = time + dt.timedelta(days=rng.choice([1, 1, 1, 1, 1, 30, 50]))
        rows.append({"transaction_id": f"T{i // 2 if i % 10 == 1 else i:03}", "account_id": account, "amount": str(rng.randrange(500)),
                     "counterparty_id": rng.choice("XY"), "counterparty_country": rng.choice(["Iran", "France"]),
                     "transaction_timestamp": str(time) if rng.random() < 0.95 else "yesterday",
                     "load_timestamp": str(loaded) if rng.random() < 0.97 else "N/A"})
    rows += rows[:20]
    columns = FEED_COLUMNS["raw_transactions"]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def sorted_rows(df):
    return sorted(map(tuple, df.select(*REFRESH_COLUMNS).collect()), key=repr)


def test_batches_equal_a_full_rebuild(spark):
    raw, countries = made_up_rows(spark), spark.createDataFrame([("Iran",)], "country string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    found = sorted_rows(refresh(store, raw, countries))
    assert found == sorted_rows(enrich_transactions(type_transactions(raw), countries))
    # a later session finds every batch complete
    assert sorted_rows(refresh(TableStore(spark, store.root), raw.limit(0), countries)) == found


def test_a_batch_reads_only_the_weeks_that_it_changes(spark):
    times = [START + dt.timedelta(days=day) for day in range(0, 80, 2)]
    rows = [(f"T{i}", "A", "5", str(t), str(t + dt.timedelta(days=1))) for i, t in enumerate(times)]
    rows.append(("late", "A", "5", str(START), str(times[-1] + dt.timedelta(days=40))))
    raw = spark.createDataFrame(rows, "transaction_id string, account_id string, amount string, transaction_timestamp string, load_timestamp string")
    raw = raw.selectExpr(*(c if c in raw.columns else f"CAST(NULL AS string) AS {c}" for c in FEED_COLUMNS["raw_transactions"]))
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    assert refresh(store, raw, spark.createDataFrame([], "country string")).count() == len(rows)
    last = max(i for i in range(20) if store.has(f"incremental/batch={i:05d}"))
    assert store.table(f"incremental/batch={last:05d}", lambda: None).count() <= 1 + 8  # itself and two weeks of earlier rows
