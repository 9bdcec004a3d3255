"""What the streaming jobs compute from arriving transactions.

The feed arrives in load-time order. Alerts, latest versions and defect counts
are reduced batch by batch; a batch's result merges with those of others in any
order, so it doesn't matter how a stream divides the feed.

Rolling windows and hourly volumes drop late rows, which depends on what had
arrived before each load date. They are worked out over the whole feed: a load
date's watermark is the latest event time of earlier load dates minus an
allowed delay, a running maximum over the small table of load dates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import CHANNELS, VELOCITY_WINDOW_DAYS
from tidewatch.functions.country import standardize_country
from tidewatch.functions.parsing import flag_unparseable, parse_amount, parse_timestamp
from tidewatch.operators.analytics import parse_load_timestamp
from tidewatch.operators.common import MICROS_PER_DAY, MICROS_PER_HOUR, bounded_broadcast, epoch_micros, with_window_buckets
from tidewatch.operators.rules import at_or_above, rules_of_type


def arrivals(raw_txns: DataFrame) -> DataFrame:
    """Typed transactions with their arrival time and batch (load date)."""
    amount = parse_amount(F.col("amount"))
    ts = parse_timestamp(F.col("transaction_timestamp"))
    loaded = parse_load_timestamp(F.col("load_timestamp"))
    return raw_txns.select(
        "transaction_id", "account_id", "counterparty_id",
        standardize_country(F.col("counterparty_country")).alias("counterparty_country_standardized"),
        amount.alias("amount_usd"),
        flag_unparseable(F.col("amount"), amount).alias("is_amount_unparseable"),
        F.upper(F.trim("channel")).alias("channel"),
        F.lower(F.trim("direction")).alias("direction"),
        ts.alias("transaction_timestamp"),
        flag_unparseable(F.col("transaction_timestamp"), ts).alias("is_txn_timestamp_unparseable"),
        loaded.alias("load_time"),
        F.to_date(loaded).alias("load_date"),
    )


def batch_watermarks(rows: DataFrame, delay_micros: int) -> DataFrame:
    """Per load date: the watermark in force, max event time of earlier batches minus the delay."""
    per_batch = rows.groupBy("load_date").agg(F.max("transaction_timestamp").alias("_batch_max"))
    earlier = Window.orderBy(F.col("load_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "load_date",
        F.timestamp_add("MICROSECOND", F.lit(-delay_micros), F.max("_batch_max").over(earlier)).alias("_watermark"),
    )


def keep_on_time(rows: DataFrame, delay_micros: int) -> DataFrame:
    """Rows with an event time that is not behind their batch's watermark (NULL times dropped)."""
    wm = F.broadcast(batch_watermarks(rows, delay_micros).withColumnRenamed("load_date", "_wm_date"))
    timed = rows.where(F.col("transaction_timestamp").isNotNull())
    return timed.join(wm, timed["load_date"].eqNullSafe(wm["_wm_date"]), "left").where(
        F.col("_watermark").isNull() | (F.col("transaction_timestamp") >= F.col("_watermark"))).drop(
        "_watermark", "_wm_date")


def _first_arrival(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """`first`, the earliest-arriving row per key (ties by event time, then the remaining columns).

    Rows whose load time could not be read count as the last arrivals. Of the
    firsts of several batches, the smallest is the first of them all.
    """
    order = F.struct(F.col("load_time").isNull().alias("late"), F.col("load_time").alias("arrived"),
                     F.col("transaction_timestamp").alias("alert_time"), *cols)
    return rows.groupBy(*keys).agg(F.min(order).alias("first"))


ALERT_KEYS = ["rule_id", "transaction_id"]


def first_threshold_hits(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Per (threshold rule, transaction ID): the first arrival at or above the rule amount."""
    return _first_arrival(at_or_above(rows, params, "ctr_threshold"), ALERT_KEYS, ["amount_usd", "account_id"])


def threshold_alerts(hits: DataFrame) -> DataFrame:
    """One alert per key from the first hits of one or more batches."""
    return hits.groupBy(*ALERT_KEYS).agg(F.min("first").alias("first")).select(
        *ALERT_KEYS, "first.account_id", "first.amount_usd", "first.alert_time")


def first_high_risk_hits(rows: DataFrame, params: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (high-risk rule, transaction ID): the first arrival in a listed country at or above the amount."""
    listed = bounded_broadcast(countries.select(F.col("country").alias("counterparty_country_standardized")).distinct())
    flagged = rows.join(listed, "counterparty_country_standardized", "left_semi")
    return _first_arrival(at_or_above(flagged, params, "high_risk_country"), ALERT_KEYS,
                          ["amount_usd", "account_id", "counterparty_country_standardized"])


def high_risk_country_alerts(hits: DataFrame) -> DataFrame:
    """One alert per key from the first hits of one or more batches."""
    return hits.groupBy(*ALERT_KEYS).agg(F.min("first").alias("first")).select(
        *ALERT_KEYS, "first.account_id", "first.counterparty_country_standardized", "first.amount_usd")


def last_versions(raw_txns: DataFrame) -> DataFrame:
    """`last`, the version with the latest load time of each transaction ID (ties by content).

    A version whose load time could not be read counts as the last arrival.
    Rows are dealt out before they are compared: nearly all IDs are different, so
    combining them where they are read would only sort whole files in memory.
    """
    loaded = parse_load_timestamp(F.col("load_timestamp"))
    order = F.struct(loaded.isNull().alias("late"), loaded.alias("arrived"), F.struct(*raw_txns.columns).alias("row"))
    return raw_txns.repartition("transaction_id").groupBy("transaction_id").agg(F.max(order).alias("last"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per transaction ID from the last versions of one or more batches."""
    return versions.repartition("transaction_id").groupBy("transaction_id").agg(F.max("last").alias("last")).select("last.row.*")


def hourly_channel_volume(rows: DataFrame, delay_micros: int = 2 * MICROS_PER_DAY) -> DataFrame:
    """Per (hour, channel): counts and amounts of rows kept by the 2-day watermark."""
    kept = keep_on_time(rows, delay_micros)
    return kept.groupBy(F.date_trunc("hour", "transaction_timestamp").cast("timestamp_ntz").alias("window_start"),
                        "channel").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount_usd"),
    )


DEFECTS = ["rows_loaded", "unparseable_amount", "unparseable_timestamp", "unknown_channel", "unknown_account"]


def defect_counts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per load date: rows and defects (unparseable amount or time, unknown channel or account)."""
    known = accounts.select(F.col("account_id").alias("_known")).distinct()
    flagged = rows.join(known, rows["account_id"] == known["_known"], "left")
    return flagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("is_amount_unparseable")).alias("unparseable_amount"),
        F.count_if(F.col("is_txn_timestamp_unparseable")).alias("unparseable_timestamp"),
        F.count_if(F.col("channel").isNotNull() & ~F.col("channel").isin(*CHANNELS)).alias("unknown_channel"),
        F.count_if(F.col("_known").isNull()).alias("unknown_account"),
    )


def first_load_dates(rows: DataFrame) -> DataFrame:
    """The load date on which each transaction ID first came."""
    return rows.groupBy("transaction_id").agg(F.min("load_date").alias("load_date"))


def feed_quality_counts(defects: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Per load date, from the counts and first dates of one or more batches: rows, defects and rows that repeat an ID."""
    per_date = defects.groupBy("load_date").agg(*(F.sum(c).alias(c) for c in DEFECTS))
    new = first_dates.groupBy("transaction_id").agg(F.min("load_date").alias("_first_date")).groupBy("_first_date").agg(
        F.count(F.lit(1)).alias("_new_ids"))
    joined = per_date.join(new, per_date["load_date"].eqNullSafe(new["_first_date"]), "left")
    return joined.select("load_date", *DEFECTS, (F.col("rows_loaded") - F.coalesce("_new_ids", F.lit(0))).alias("repeated_id"))


# ------------------------------------------------ arrival-constrained windows

# Arrival day given to rows whose load time could not be read: after every real batch.
LAST_ARRIVAL = 1 << 40
# Target rows per (account slice, time bucket) group, and the most slices per bucket.
ROWS_PER_GROUP = 200_000
MAX_SLICES = 4096


def _window_count_kernel(width: int):
    """The per-group function, built as a closure so it ships to Python workers by value."""

    def counts(pdf: pd.DataFrame) -> pd.DataFrame:
        """For owner rows: count and cent sum of same-account rows in [t - width, t] that arrived no later.

        Rows are ordered by (account, time) through one composite integer key,
        so the window bounds of every row come from two binary searches; then,
        for each arrival day present, prefix sums over the rows that had
        arrived by that day give the answers for the rows arriving that day.
        """
        account = pd.factorize(pdf["account_id"])[0].astype(np.int64)
        us = pdf["_us"].to_numpy(np.int64)
        rel = us - us.min()
        span = int(rel.max()) + width + 1
        key = account * span + rel
        order = np.argsort(key, kind="stable")
        key_sorted = key[order]
        lo = np.searchsorted(key_sorted, key - width, side="left")
        hi = np.searchsorted(key_sorted, key, side="right")
        arrival = pdf["_arrival"].to_numpy(np.int64)
        cents = pdf["_cents"].fillna(0).to_numpy(np.int64)
        arrival_sorted, cents_sorted = arrival[order], cents[order]
        out_cnt = np.zeros(len(pdf), np.int64)
        out_sum = np.zeros(len(pdf), np.int64)
        for day in np.unique(arrival):
            arrived = arrival_sorted <= day
            cnt = np.concatenate(([0], np.cumsum(arrived)))
            amt = np.concatenate(([0], np.cumsum(np.where(arrived, cents_sorted, 0))))
            rows = arrival == day
            out_cnt[rows] = cnt[hi[rows]] - cnt[lo[rows]]
            out_sum[rows] = amt[hi[rows]] - amt[lo[rows]]
        owner = pdf["_owner"].to_numpy(bool)
        return pd.DataFrame({"_row": pdf["_row"].to_numpy(np.int64)[owner], "_count": out_cnt[owner],
                             "_sum_cents": out_sum[owner]})

    return counts


def arrived_window_counts(kept: DataFrame, width: int, amount_col: str | None = "amount_usd") -> DataFrame:
    """Add `_count` and `_sum_cents`: rows of the account in [t - width, t] that arrived in the same or an earlier batch.

    Rows are split into groups of (account slice, time bucket), the previous
    bucket copied in as context, so a group spans at most two window widths;
    a busy account is spread over all of its buckets. The number of account
    slices grows with the rows per bucket (about `ROWS_PER_GROUP` rows per
    group). Each group is solved with vectorized prefix sums.
    """
    rows = kept.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_us", epoch_micros(F.col("transaction_timestamp"))).withColumn(
        "_arrival", F.coalesce(F.datediff("load_date", F.lit("1970-01-01").cast("date")).cast("long"),
                               F.lit(LAST_ARRIVAL))).withColumn(
        "_cents", (F.col(amount_col) * 100).cast("long") if amount_col else F.lit(0).cast("long"))
    bucketed = with_window_buckets(rows.select("_row", "account_id", "_us", "_arrival", "_cents"), "_us", width)
    sizing = rows.agg(F.count(F.lit(1)).alias("n"),
                      F.approx_count_distinct(F.floor(F.col("_us") / F.lit(width))).alias("b")).collect()[0]
    slices = max(1, min(MAX_SLICES, -(-int(sizing["n"]) // max(int(sizing["b"] or 1), 1) // ROWS_PER_GROUP)))
    bucketed = bucketed.withColumn("_slice", F.pmod(F.hash("account_id"), F.lit(slices)))
    counts = bucketed.groupBy("_slice", "_bucket").applyInPandas(
        _window_count_kernel(width), "_row long, _count long, _sum_cents long")
    return rows.join(counts, "_row").drop("_us", "_arrival", "_cents")


def streaming_rolling_velocity(rows: DataFrame, window_days: int = VELOCITY_WINDOW_DAYS) -> DataFrame:
    """Per kept row: its 7-day count and sum over kept rows of the account that had arrived by then."""
    width = window_days * MICROS_PER_DAY
    kept = keep_on_time(rows, width)
    counted = arrived_window_counts(kept, width)
    return counted.select(
        "transaction_id", "account_id", "transaction_timestamp",
        (F.col("_sum_cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("rolling_7day_txn_sum"),
        F.col("_count").alias("txn_count_velocity_7day"))


def streaming_structuring_alerts(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Candidates at which the account's arrived structuring candidates in the window reach the rule count."""
    out = None
    for r in rules_of_type(params, "structuring").orderBy("rule_id").toLocalIterator():
        width = int(r["window_hrs"]) * MICROS_PER_HOUR
        kept = keep_on_time(rows, width)
        cand = kept.where((F.col("direction") == "debit")
                          & F.col("amount_usd").between(F.lit(r["min_amt"]), F.lit(r["max_amt"])))
        counted = arrived_window_counts(cand, width, amount_col=None)
        hits = counted.where(F.col("_count") >= F.lit(int(r["min_count"]))).select(
            F.lit(r["rule_id"]).alias("rule_id"), "account_id", "transaction_id",
            F.col("transaction_timestamp").alias("alert_time"), F.col("_count").alias("cluster_count"))
        out = hits if out is None else out.unionByName(hits)
    if out is None:
        out = rows.limit(0).select(F.lit(None).cast("string").alias("rule_id"), "account_id", "transaction_id",
                                   F.col("transaction_timestamp").alias("alert_time"),
                                   F.lit(0).cast("long").alias("cluster_count"))
    return out
