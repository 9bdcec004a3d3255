"""Runs merged with the previous run's tables: upserts, inserts and the versioned customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.operators.merge import give_unique_keys, has_unique, insert_missing, update_where, upsert
from tidewatch.operators.star import dim_customer_scd2, fact_transactions


def test_upsert_updates_listed_columns_and_inserts(spark):
    prev = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), (None, "n", 3)], "k string, name string, v int")
    src = spark.createDataFrame([("a", None, 9), ("c", "z", 4), (None, "m", 5)], "k string, name string, v int")
    got = sorted(upsert(prev, src, ["k"], ["name"]).collect(), key=lambda r: (r.k is None, str(r.k)))
    assert [tuple(r) for r in got] == [("a", None, 1), ("b", "y", 2), ("c", "z", 4), (None, "m", 3)]


def test_insert_missing_and_update_where(spark):
    prev = spark.createDataFrame([(1, False), (2, False)], "k int, flag boolean")
    src = spark.createDataFrame([(2, True), (3, True)], "k int, flag boolean")
    assert sorted(tuple(r) for r in insert_missing(prev, src, ["k"]).collect()) == [(1, False), (2, False), (3, True)]
    hits = spark.createDataFrame([(1,)], "k int")
    assert sorted(tuple(r) for r in update_where(prev, hits, ["k"], {"flag": F.lit(True)}).collect()) == [
        (1, True), (2, False)]


def customers(spark, rows):
    df = spark.createDataFrame(rows, "customer_id_resolved string, risk_rating string, pep_flag boolean")
    return df.withColumn("country_standardized", F.lit("US")).withColumn("occupation_business_type", F.lit(None).cast("string"))


def test_scd2_versions_on_rating_change_only(spark):
    day1, day2 = dt.date(2026, 6, 30), dt.date(2026, 7, 31)
    risk = spark.createDataFrame([("C1", 10), ("C2", 0), ("C3", 0)], "customer_id_resolved string, customer_base_risk_score int")
    first = dim_customer_scd2(customers(spark, [("C1", "Low", False), ("C2", "High", False), ("C3", None, False)]),
                              risk, day1).cache()
    assert first.where("is_current").count() == 3
    # C1 changes rating, C2 only changes PEP status, C3 moves from NULL to a rating, C4 is new.
    second = dim_customer_scd2(
        customers(spark, [("C1", "High", False), ("C2", "High", True), ("C3", "Low", False), ("C4", "Low", False)]),
        risk, day2, prev=first).collect()
    rows = sorted((r.customer_id, r.risk_rating, r.effective_date, r.end_date, r.is_current) for r in second)
    assert rows == [
        ("C1", "High", day2, None, True),
        ("C1", "Low", day1, day2, False),
        ("C2", "High", day1, None, True),
        ("C3", None, day1, None, True),
        ("C4", "Low", day2, None, True),
    ]
    keys = [r.customer_key for r in second]
    assert len(keys) == len(set(keys))
    assert {r.customer_key for r in first.collect()} <= set(keys)


def test_rows_given_the_same_key_get_keys_of_their_own(spark):
    """Made-up clash: five rows share key 7, one of them held it before; two more share key 9."""
    prev = spark.createDataFrame([(7, "c"), (8, "h")], "key long, k string")
    table = spark.createDataFrame(
        [(7, "a"), (7, "b"), (7, "c"), (7, None), (7, ""), (8, "h"), (9, "x"), (9, "y"), (1, "z")], "key long, k string")
    assert not has_unique(table, "key")
    first = {r.k: r.key for r in give_unique_keys(table, "key", ["k"], prev).collect()}
    again = {r.k: r.key for r in give_unique_keys(table, "key", ["k"], prev).collect()}
    assert first == again and len(first) == 9 and len(set(first.values())) == 9
    assert (first["c"], first["h"], first["x"], first["z"]) == (7, 8, 9, 1)
    assert has_unique(give_unique_keys(table, "key", ["k"], None), "key")


def test_transaction_fact_merge_reads_and_shuffles_both_nights_once(spark):
    day = dt.date(2025, 1, 1)
    txns = spark.createDataFrame([("T1", 5), ("T2", 6), ("T2", 7)], "transaction_id string, amount_usd int").select(
        "*", F.lit("A").alias("account_id"), F.lit("US").alias("counterparty_country_standardized"), F.lit(day).alias("transaction_date"),
        F.lit("ACH").alias("channel"), F.lit("debit").alias("direction"))
    accounts = spark.createDataFrame([("A", 1)], "account_id string, account_key long")
    geo = spark.createDataFrame([(1, "US")], "geo_key long, country string")
    calendar = spark.createDataFrame([(20250101, day)], "date_key int, full_date date")
    none, hit = (spark.createDataFrame(ids, "transaction_id string") for ids in ([], [("T1",)]))
    first = fact_transactions(txns.where("transaction_id = 'T1'"), accounts, geo, calendar, none, none)
    second = fact_transactions(txns, accounts, geo, calendar, hit, none, first)
    assert sorted((r.transaction_key, r.amount_usd, r.structuring_flag) for r in second.collect()) == [
        ("T1", 5, True), ("T2", 6, False), ("T2", 7, False)]
    plan = second._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "LeftAnti" not in plan
