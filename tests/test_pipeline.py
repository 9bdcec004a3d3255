"""Whole-run properties: gate shapes, reconciliations, reruns and graph results against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tidewatch.operators import graph
from tidewatch.plans import jobs
from tidewatch.sources.tables import read_feed_table


def test_gates_have_all_named_checks(spark, small_dir):
    g1 = jobs.gate_bronze_to_silver(spark, small_dir).collect()
    g2 = jobs.gate_silver_to_gold(spark, small_dir).collect()
    assert [r.check_id for r in g1] == [f"A{i}" for i in range(1, 41)]
    assert [r.check_id for r in g2] == [f"B{i}" for i in range(1, 48)]
    assert len({r.run_timestamp for r in g1 + g2}) == 1
    assert {r.check_result for r in g1 + g2} <= {"PASS", "WARN", "FAIL"}
    summary = jobs.dq_run_summary(spark, small_dir).collect()
    assert sum(r.check_count for r in summary) == 87


def test_kept_plus_excluded_equals_input(spark, small_dir):
    txns = jobs.build_silver_transactions(spark, small_dir).count()
    orphans = jobs.excluded_orphan_transactions(spark, small_dir).count()
    kept = jobs.fact_transactions(spark, small_dir).count()
    dropped_silently = (jobs.build_silver_transactions(spark, small_dir)
                        .join(jobs.dim_account(spark, small_dir).select("account_id"), "account_id", "left_semi")
                        .where(F.col("counterparty_country_standardized").isNull() | F.col("transaction_date").isNull())
                        .count())
    assert kept + orphans + dropped_silently == txns


def test_publish_views_counts_match(spark, small_dir):
    counts = {r.view_name: r.row_count for r in jobs.publish_kpi_views(spark, small_dir).collect()}
    assert counts["vw_alert_funnel"] == jobs.alert_funnel(spark, small_dir).count()
    assert spark.table("vw_rule_performance").count() == counts["vw_rule_performance"]


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _dob(text):
    import datetime as dt
    import re

    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
        if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            m, d, y = (int(x) for x in text.split("/"))
            return dt.date(y, m, d)
    except ValueError:
        return None
    return None


def test_customer_links_match_union_find(spark, small_dir):
    import re

    raw = read_feed_table(spark, small_dir, "raw_customer").collect()
    groups = {}
    for r in raw:
        number = re.sub(r"[-\s]", "", r.ssn_id_number.strip(" ")) if r.ssn_id_number is not None else ""
        if number:
            groups.setdefault(("id", number), []).append(r.customer_id)
        name = re.sub("[^A-Z]", "", r.full_name.upper()) if r.full_name is not None else None
        dob = _dob(r.dob)
        if name is not None and dob is not None:
            groups.setdefault(("nd", name, dob), []).append(r.customer_id)
    pairs = [(ids[0], other) for ids in groups.values() for other in ids[1:]]
    expected = union_find(pairs, {r.customer_id for r in raw})
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_link_components(spark, small_dir).collect()}
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in expected.items()}


def test_risk_stays_within_connected_accounts(spark):
    # Made-up payments: A and B share a counterparty, C and D another one, E has one of its own.
    pairs = [("A", "p"), ("B", "p"), ("C", "q"), ("D", "q"), ("E", "r"), (None, "p"), ("A", None)]
    txns = spark.createDataFrame(pairs, "account_id string, counterparty_id string")
    seeds = spark.createDataFrame([("A",), ("A",), ("Z",)], "account_id string")
    got = {r.account_id: r.network_risk for r in graph.risk_propagation_scores(txns, seeds).collect()}
    # a = 0.15 * 1/2 + 0.85 * b and b = 0.85 * a
    a = 0.075 / (1 - 0.85**2)
    assert got == {"A": round(a, 8), "B": round(0.85 * a, 8), "C": 0.0, "D": 0.0, "E": 0.0}
    assert {r.network_risk for r in graph.risk_propagation_scores(txns, seeds.limit(0)).collect()} == {0.0}
    assert graph.risk_propagation_scores(txns.limit(0), seeds).count() == 0
