"""Results kept for later sessions: the monthly gate log and stored KPI views."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import cleanse, quality
from tidewatch.operators.analytics import parse_load_timestamp
from tidewatch.plans import jobs
from tidewatch.plans.monitoring import monitoring_run
from tidewatch.sources.catalog import describe_views, open_views, publish_views


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_gate_history_equals_a_gate_run_on_what_was_loaded(spark, source):
    run = monitoring_run(spark, source)
    rows = jobs.gate_result_history(spark, source).collect()
    dates = sorted({r.run_date for r in rows})
    assert len(rows) == 18 * 40 and len(dates) == 18 and (dates[0], dates[-1]) == (dt.date(2025, 1, 31), dt.date(2026, 6, 30))
    found = {(r.run_date, r.check_name): r for r in rows}
    for day in (dates[0], dates[8], dates[-1]):
        raw = run.raw("raw_transactions").where(F.to_date(parse_load_timestamp(F.col("load_timestamp"))) <= F.lit(day))
        silver = cleanse.enrich_transactions(cleanse.type_transactions(raw), run.high_risk_countries)
        gate = quality.gate_bronze_to_silver(
            run.raw("raw_customer"), run.raw("raw_account"), raw, run.raw("raw_watchlist"), run.raw("raw_rule"), run.customers,
            run.customer_entity_map, run.accounts, run.watchlist, run.high_risk_countries, silver, dt.datetime(2026, 6, 30))
        for r in gate.collect():
            kept = found[day, r.check_name]
            assert (kept.check_result, kept.actual_value) == (r.check_result, r.actual_value), (day, r.check_name)

    order = ["PASS", "WARN", "FAIL"]
    for name in {r.check_name for r in rows}:
        before, lasted = None, 0
        for day in dates:
            r = found[day, name]
            lasted = lasted + 1 if before == r.check_result else 1
            change = None if before is None else order.index(r.check_result) - order.index(before)
            trend = None if change is None else "worse" if change > 0 else "better" if change < 0 else "same"
            assert (r.previous_result, r.trend, r.runs_in_state) == (before, trend, lasted)
            before = r.check_result

    # the log keeps its rows and gains none when the job runs again
    assert sorted(map(tuple, jobs.gate_result_history(spark, source).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_a_new_session_finds_the_latest_views(spark):
    location = tempfile.mkdtemp(prefix="views-", dir="/tmp")
    publish_views(spark, location, {"vw_a": spark.range(3), "vw_b": spark.sql("SELECT 'x' AS k, 1.50BD AS v")})
    publish_views(spark, location, {"vw_a": spark.range(5), "vw_b": spark.sql("SELECT 'x' AS k, 1.50BD AS v")})
    session = spark.newSession()
    assert open_views(session, location) == ["vw_a", "vw_b"]
    assert session.table("vw_a").count() == 5
    assert describe_views(spark.newSession(), location) == [
        ("vw_a", "id", 1, "bigint", 5), ("vw_b", "k", 1, "string", 1), ("vw_b", "v", 2, "decimal(3,2)", 1)]
    assert open_views(spark, f"{location}/nothing") == []


def test_catalog_lists_the_twelve_views(spark, source):
    first = jobs.kpi_view_catalog(spark, source).collect()
    counts = {r.view_name: r.row_count for r in jobs.publish_kpi_views(spark, source).collect()}
    assert {r.view_name: r.row_count for r in first} == counts and len(counts) == 12
    assert jobs.kpi_view_catalog(spark, source).collect() == first
