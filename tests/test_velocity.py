"""Velocity and day gaps against a plain count over made-up accounts with ties, long silences and missing times."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from tests.test_rules import T0, raw_rows, silver
from tidewatch.operators.cleanse import add_velocity_and_gaps, type_transactions

WEEK = dt.timedelta(days=7)


def expected(rows):
    accounts = defaultdict(list)
    for row in rows:
        accounts[row[1]].append(row)
    out = []
    for own in accounts.values():
        timed = sorted((r for r in own if r[4]), key=lambda r: (r[4], r[0]))
        for i, row in enumerate(timed):
            frame = [Decimal(r[3]) for r in timed if row[4] - WEEK <= r[4] <= row[4]]
            gap = (row[4].date() - timed[i - 1][4].date()).days if i else None
            out.append((row[0], sum(frame), len(frame), gap))
        missing = [r for r in own if not r[4]]
        out += [(r[0], sum(Decimal(m[3]) for m in missing), len(missing), None) for r in missing]
    return sorted(out, key=lambda r: r[0])


def test_velocity_and_gaps_match_a_plain_count(spark):
    rng = random.Random(4)
    rows, time = [], T0
    for i in range(400):
        time += rng.choice([dt.timedelta(0), dt.timedelta(hours=5), WEEK, WEEK + dt.timedelta(seconds=1), dt.timedelta(days=rng.choice([1, 1, 1, 90]))])
        rows.append((f"T{i:03}", rng.choice("AAB"), "debit", str(rng.randint(-50, 500)), time if rng.random() < 0.97 else None))
    found = silver(spark, rows).select(
        "transaction_id", "rolling_7day_txn_sum", "txn_count_velocity_7day", "days_since_last_txn").orderBy("transaction_id")
    assert [tuple(r) for r in found.collect()] == expected(rows)


def test_whole_rows_are_sorted_once(spark):
    typed = type_transactions(raw_rows(spark, [("T1", "A", "debit", "5", T0)]))
    plan = add_velocity_and_gaps(typed)._jdf.queryExecution().executedPlan().toString()
    # the other sort is that of the accounts' last activity
    assert sum("Sort [" in line for line in plan.splitlines()) <= 2
