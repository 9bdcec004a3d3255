"""A second nightly run over the same input, merged with the first, changes no dimension."""

from __future__ import annotations

import tempfile

from tidewatch.plans.monitoring import MonitoringRun


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rerun_on_same_input_keeps_dimensions(spark, data_dir):
    import os

    source = os.path.join(data_dir, "sf0.001")
    first = MonitoringRun(spark, source, run_dir=tempfile.mkdtemp(prefix="first-", dir="/tmp"))
    second = MonitoringRun(spark, source, run_dir=tempfile.mkdtemp(prefix="second-", dir="/tmp"), prev=first)
    for name in ("dim_date", "dim_geography", "dim_rule", "dim_watchlist", "dim_customer", "dim_account",
                 "fact_customer_risk_snapshot"):
        assert rows(getattr(second, name)) == rows(getattr(first, name)), name
    assert rows(second.fact_transactions) == rows(first.fact_transactions)


def test_gate_outcomes_on_known_defects(spark, small_dir):
    from tidewatch.plans import jobs

    results = {r.check_name: r.check_result for r in jobs.gate_bronze_to_silver(spark, small_dir).collect()}
    results.update({r.check_name: r.check_result for r in jobs.gate_silver_to_gold(spark, small_dir).collect()})
    # The feeds carry orphan accounts, repeated IDs and non-standard account types by construction.
    assert results["transactions_orphaned_accounts"] == "FAIL"
    assert results["duplicate_transaction_ids"] == "FAIL"
    assert results["account_type_unexpected_values"] == "WARN"
    assert results["watchlist_entities_missing_geography"] == "WARN"
    assert results["transaction_row_count_match"] == "PASS"
    assert results["dim_customer_duplicate_current_flag"] == "PASS"
    assert results["sla_overdue_flag_consistency"] == "PASS"
