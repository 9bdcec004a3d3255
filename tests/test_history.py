"""Jobs over changed feeds merge with the last complete nightly run."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tidewatch.config import AS_OF
from tidewatch.plans import jobs
from tidewatch.plans.monitoring import INPUT_TABLES


def _rewrite(folder: str, table: str, column: str, change) -> None:
    path = f"{folder}/{table}.parquet"
    rows = pq.read_table(path)
    place = rows.schema.get_field_index(column)
    pq.write_table(rows.set_column(place, column, pa.array(change(rows), pa.string())), path)


def test_second_night_merges_with_the_first(spark, data_dir):
    feeds = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    for name in INPUT_TABLES:
        pq.write_table(pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet")), f"{feeds}/{name}.parquet")
    jobs.nightly_monitoring_run(spark, feeds)
    customers = {r.customer_id: r for r in jobs.dim_customer_scd2(spark, feeds).collect()}
    accounts = {r.account_id: r.account_key for r in jobs.dim_account(spark, feeds).collect()}
    sanctioned = {r.country for r in jobs.dim_geography(spark, feeds).collect() if r.is_sanctioned_country}
    facts = jobs.fact_transactions(spark, feeds).count()
    assert len(sanctioned) > 1

    # The second night's feeds are made up: one customer is rated anew, and the sanctions list names one country only.
    changed = min(c for c, r in customers.items() if r.risk_rating is not None)
    _rewrite(feeds, "raw_customer", "risk_rating", lambda t: [
        "A new rating" if c == changed else r for c, r in zip(t["customer_id"].to_pylist(), t["risk_rating"].to_pylist())])
    _rewrite(feeds, "raw_watchlist", "country", lambda t: [t["country"][0].as_py()] * len(t))

    versions = [r for r in jobs.dim_customer_scd2(spark, feeds).collect() if r.customer_id == changed]
    old, new = sorted(versions, key=lambda r: r.is_current)
    assert (old.customer_key, old.risk_rating, old.is_current, old.end_date) == (
        customers[changed].customer_key, customers[changed].risk_rating, False, AS_OF)
    assert (new.risk_rating, new.is_current, new.end_date) == ("A new rating", True, None)
    assert jobs.dim_customer_scd2(spark, feeds).count() == len(customers) + 1
    assert {r.account_id: r.account_key for r in jobs.dim_account(spark, feeds).collect()} == accounts
    assert sanctioned <= {r.country for r in jobs.dim_geography(spark, feeds).collect() if r.is_sanctioned_country}
    assert jobs.fact_transactions(spark, feeds).count() == facts
