"""Detectors against brute-force versions on small made-up accounts, including edge timings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.operators.cleanse import enrich_transactions, type_transactions
from tidewatch.operators.rules import detect_rapid_movement, detect_structuring, rule_backtest, rule_params

T0 = dt.datetime(2025, 3, 1)
RAW_COLUMNS = ("transaction_id string, account_id string, counterparty_id string, counterparty_name string, "
               "counterparty_country string, amount string, currency string, channel string, direction string, "
               "transaction_timestamp string, source_system string, load_timestamp string")


def raw_rows(spark, rows):
    """rows: (txn_id, account, direction, amount text, timestamp)."""
    data = [(t, a, "CP1", "Cp", "US", amt, "USD", "CASH", d, ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None, "S",
             "2025-06-01 00:00:00") for t, a, d, amt, ts in rows]
    return spark.createDataFrame(data, RAW_COLUMNS)


def silver(spark, rows):
    countries = spark.createDataFrame([("Russia",)], "country string")
    return enrich_transactions(type_transactions(raw_rows(spark, rows)), countries)


def rules(spark, *specs):
    return rule_params(spark.createDataFrame(
        [(rid, rid, typ, js, None) for rid, typ, js in specs],
        "rule_id string, rule_name string, rule_type string, threshold_params string, effective_date string"))


def test_structuring_edges(spark):
    rows = [
        ("T1", "A", "debit", "8000", T0),
        ("T2", "A", "debit", "9999", T0 + dt.timedelta(hours=24)),
        ("T3", "A", "debit", "9999.00", T0 + dt.timedelta(hours=72)),     # exactly 72 h after T1: hits
        ("T4", "A", "debit", "9999.01", T0 + dt.timedelta(hours=73)),     # above the band
        ("T5", "B", "debit", "7999.99", T0),
        ("T6", "B", "credit", "9000", T0),
    ]
    p = rules(spark, ("S1", "structuring", '{"min_amt":8000,"max_amt":9999,"window_hrs":72,"min_count":3}'))
    hits = detect_structuring(silver(spark, rows), p).collect()
    assert [(h.account_id, h.transaction_id, h.cluster_count) for h in hits] == [("A", "T3", 3)]


def test_rapid_movement_edges(spark):
    rows = [
        ("C1", "A", "credit", "10000", T0),
        ("D0", "A", "debit", "9500", T0),                                 # same instant: no pair
        ("D1", "A", "debit", "9000", T0 + dt.timedelta(days=3)),          # exactly 3 days and 90%: pair
        ("C2", "B", "credit", "20000", T0),
        ("D2", "B", "debit", "9000", T0 + dt.timedelta(hours=1)),         # two debits only sum to 90%
        ("D3", "B", "debit", "9000", T0 + dt.timedelta(hours=2)),
    ]
    p = rules(spark, ("R1", "rapid_movement", '{"window_days":3,"min_pct_outbound":0.9,"min_amt":10000}'))
    hits = detect_rapid_movement(silver(spark, rows), p).collect()
    assert [(h.account_id, h.transaction_id, h.inbound_amount, h.outbound_amount) for h in hits] == [
        ("A", "D1", Decimal("10000.00"), Decimal("9000.00"))]


def brute_structuring(rows, lo, hi, hours, need):
    cands = [r for r in rows if r[2] == "debit" and lo <= Decimal(r[3]) <= hi]
    best = {}
    for t, a, _, _, ts in cands:
        n = sum(1 for o in cands if o[1] == a and ts - dt.timedelta(hours=hours) <= o[4] <= ts)
        if n >= need:
            key = (-ts.timestamp(), t)
            if a not in best or key < best[a][0]:
                best[a] = (key, t, n)
    return sorted((a, v[1], v[2]) for a, v in best.items())


def brute_rapid(rows, min_amt, pct, days):
    best = {}
    for c in rows:
        if c[2] != "credit" or Decimal(c[3]) < min_amt:
            continue
        for d in rows:
            if d[1] == c[1] and d[2] == "debit" and c[4] < d[4] <= c[4] + dt.timedelta(days=days) \
                    and Decimal(d[3]) >= pct * Decimal(c[3]):
                key = (d[4], d[0], Decimal(c[3]))
                if d[1] not in best or key < best[d[1]]:
                    best[d[1]] = key
    return sorted((a, k[1], k[2]) for a, k in best.items())


row_strategy = st.tuples(
    st.sampled_from(["A", "B"]),
    st.sampled_from(["debit", "credit"]),
    st.sampled_from(["7999", "8000", "8500", "9999", "10000", "12000", "20000"]),
    st.integers(min_value=0, max_value=24 * 10),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=25))
def test_detectors_match_brute_force(spark, draws):
    rows = [(f"T{i:03d}", a, d, amt, T0 + dt.timedelta(hours=h)) for i, (a, d, amt, h) in enumerate(draws)]
    txns = silver(spark, rows)
    p = rules(spark, ("S1", "structuring", '{"min_amt":8000,"max_amt":9999,"window_hrs":72,"min_count":2}'),
              ("R1", "rapid_movement", '{"window_days":3,"min_pct_outbound":0.9,"min_amt":10000}'))
    got_s = sorted((h.account_id, h.transaction_id, h.cluster_count) for h in detect_structuring(txns, p).collect())
    assert got_s == brute_structuring(rows, Decimal(8000), Decimal(9999), 72, 2)
    got_r = sorted((h.account_id, h.transaction_id, h.inbound_amount) for h in detect_rapid_movement(txns, p).collect())
    assert got_r == brute_rapid(rows, Decimal(10000), Decimal("0.9"), 3)


def test_missing_threshold_fails(spark):
    import pytest

    p = rules(spark, ("C1", "ctr_threshold", '{"threshold":10000}'))
    with pytest.raises(Exception):
        p.collect()


@settings(max_examples=4, deadline=None)
@given(st.lists(row_strategy, min_size=5, max_size=25))
def test_backtest_matches_brute_force(spark, draws):
    """Made-up rules: one changed, one withdrawn, one new, one without a detector, and cases on some transactions."""
    rows = [(f"T{i:03d}", a, d, amt, T0 + dt.timedelta(hours=h)) for i, (a, d, amt, h) in enumerate(draws)]
    current = rules(spark, ("S1", "structuring", '{"min_amt":8000,"max_amt":9999,"window_hrs":72,"min_count":2}'),
                    ("C1", "ctr_threshold", '{"min_amt":10000}'), ("X1", "unknown", "{}"))
    proposed = rules(spark, ("S1", "structuring", '{"min_amt":7000,"max_amt":9999,"window_hrs":24,"min_count":2}'),
                     ("R1", "rapid_movement", '{"window_days":3,"min_pct_outbound":0.9,"min_amt":10000}'), ("X1", "unknown", "{}"))
    before = {("S1", a, t) for a, t, _ in brute_structuring(rows, Decimal(8000), Decimal(9999), 72, 2)}
    before |= {("C1", r[1], r[0]) for r in rows if Decimal(r[3]) >= 10000}
    after = {("S1", a, t) for a, t, _ in brute_structuring(rows, Decimal(7000), Decimal(9999), 24, 2)}
    after |= {("R1", a, t) for a, t, _ in brute_rapid(rows, Decimal(10000), Decimal("0.9"), 3)}
    cases = [(i, f"T{i % len(rows):03d}", ["SAR Filed", "false_positive", None][i % 3]) for i in range(30)] * 2
    table = spark.createDataFrame([(i, t, d, T0) for i, t, d in cases],
                                  "case_id long, transaction_id string, disposition string, opened_at timestamp")

    def known(alerts, rule, outcome):
        on = {t for r, _, t in alerts if r == rule}
        return len({i for i, t, d in cases if t in on and (d or "").lower().replace(" ", "_") == outcome})

    found = {r.rule_id: tuple(r)[1:] for r in rule_backtest(silver(spark, rows), current, proposed, table).collect()}
    gained, lost = after - before, before - after
    assert found == {rule: (*(sum(r == rule for r, _, _ in alerts) for alerts in (before, after, gained, lost)),
                            known(gained, rule, "sar_filed"), known(lost, rule, "sar_filed"),
                            known(gained, rule, "false_positive"), known(lost, rule, "false_positive"))
                     for rule in ("S1", "C1", "R1", "X1")}


def test_rapid_movement_leaves_small_payments_out_before_pairing(spark):
    p = rules(spark, ("R1", "rapid_movement", '{"window_days":3,"min_pct_outbound":0.9,"min_amt":10000}'))
    found = detect_rapid_movement(silver(spark, [("C1", "A", "credit", "10000", T0)]), p)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Join Cross" not in plan
