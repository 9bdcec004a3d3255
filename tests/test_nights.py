"""Successive nights: replayed from one folder, and over dated folders of their own."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tidewatch.plans import nights
from tidewatch.plans.monitoring import INPUT_TABLES, monitoring_run


def test_second_night_keeps_changes_and_adds_rows(spark, small_dir):
    first, second = nights.two_nights(spark, small_dir)
    found = {r.table_name: r for r in nights.two_night_star_load(spark, small_dir).collect()}
    assert set(found) == set(nights.LOADED)
    for job, table in nights.LOADED.items():
        old, new = (Counter(map(tuple, getattr(night, table).collect())) for night in (first, second))
        r = found[job]
        assert (r.rows_night1, r.rows_night2) == (old.total(), new.total()) and r.rows_night1 > 0
        assert r.new_rows == new.total() - old.total()
        assert r.changed_rows == (old - new).total()
    assert found["fact_transactions"].new_rows > 0
    changed = [r for r in second.dim_customer.collect() if not r.is_current]
    assert found["dim_customer_scd2"].changed_rows == len(changed) > 0
    assert {r.end_date for r in changed} == {second.as_of} and {r.effective_date for r in changed} == {first.as_of}

    again = nights.NextNight(second, second)  # the same feeds once more
    for table in nights.LOADED.values():
        assert Counter(map(tuple, getattr(again, table).collect())) == Counter(map(tuple, getattr(second, table).collect()))


def test_keys_are_unique_and_stay(spark, small_dir):
    rows = nights.stable_dimension_keys(spark, small_dir).collect()
    assert len({(r.table_name, r.key_night2) for r in rows}) == len({(r.table_name, r.natural_key) for r in rows}) == len(rows)
    assert all(r.key_night1 in (None, r.key_night2) for r in rows)
    assert any(r.key_night1 is None for r in rows)


def test_dated_folders_share_their_history(spark, data_dir):
    """The second folder's feeds are made up: its sanctions list names one country only."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    folders = [f"{landing}/2026-06-29", f"{landing}/2026-06-30"]
    for folder in folders:
        os.mkdir(folder)
        for name in INPUT_TABLES:
            rows = pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
            if name == "raw_watchlist" and folder is folders[1]:
                place = rows.schema.get_field_index("country")
                rows = rows.set_column(place, "country", pa.array([rows["country"][0].as_py()] * len(rows), pa.string()))
            pq.write_table(rows, f"{folder}/{name}.parquet")
    first = monitoring_run(spark, folders[0])
    first.build_all()
    second = monitoring_run(spark, folders[1])
    assert second.prev.store.root == first.store.root
    assert (str(first.as_of), str(second.as_of)) == ("2026-06-29", "2026-06-30")
    sanctioned = {r.country for r in first.dim_geography.collect() if r.is_sanctioned_country}
    assert len(sanctioned) > 1
    assert sanctioned <= {r.country for r in second.dim_geography.collect() if r.is_sanctioned_country}
    assert second.dim_customer.where("is_current").count() == first.dim_customer.count()
