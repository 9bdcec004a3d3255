"""Bursts of activity and active parties over time, kept as small summaries that new batches add to.

Summaries of one span of time merge into one, whatever batches their rows came
in. Results rest on the summaries alone, so no batch is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.parsing import parse_amount, parse_timestamp
from tidewatch.operators.common import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, with_window_buckets

SESSION_GAP_HOURS = 72
ACTIVE_DAYS = 30
# Sketches of 2**14 registers: a standard error of 0.8%, and exact counts while they are small.
SKETCH_BITS = 14


# --------------------------------------------------------------- sessions

def activity_spans(raw: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Raw transactions summed up per account and block of time; rows without a readable time are left out.

    A block is as long as the gap that ends a session, so its rows always belong together.
    """
    time, amount, direction = parse_timestamp(F.col("transaction_timestamp")), parse_amount(F.col("amount")), F.lower(F.trim("direction"))
    rows = raw.select("account_id", time.alias("time"), amount.alias("amount"), direction.alias("direction")).where("time IS NOT NULL")
    return rows.groupBy("account_id", F.floor(epoch_micros(F.col("time")) / (gap_hours * MICROS_PER_HOUR)).alias("block")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("txn_count"),
        _money(F.when(F.col("direction") == "credit", F.col("amount"))).alias("credit"),
        _money(F.when(F.col("direction") == "debit", F.col("amount"))).alias("debit"))


def _money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def activity_sessions(spans: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Sessions of each account over the spans of all batches so far.

    A span that came late may lengthen a session or join two; the joined one
    then stands in place of both. An account has at most one row per block of
    time here, however many transactions it has.
    """
    sums = [F.sum("txn_count").alias("txn_count"), _money(F.col("credit")).alias("credit"), _money(F.col("debit")).alias("debit")]
    blocks = spans.groupBy("account_id", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)
    by_time = Window.partitionBy("account_id").orderBy("block")
    pause = epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(by_time))
    opens = F.coalesce((pause > gap_hours * MICROS_PER_HOUR).cast("int"), F.lit(1))
    numbered = blocks.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(by_time))
    return numbered.groupBy("account_id", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), *sums).select(
        "account_id", "session_start", "session_end", "txn_count", F.col("credit").alias("credit_amount_usd"),
        F.col("debit").alias("debit_amount_usd"))


# --------------------------------------------------------- active parties

def day_summaries(raw: DataFrame) -> DataFrame:
    """Per day with transactions: their number, and sketches of the accounts and counterparties that took part."""
    days = raw.select(F.to_date(parse_timestamp(F.col("transaction_timestamp"))).alias("transaction_date"), "account_id",
                      "counterparty_id").where("transaction_date IS NOT NULL")
    return days.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("txn_count"), F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts"),
        F.hll_sketch_agg("counterparty_id", SKETCH_BITS).alias("counterparties"))


def merge_days(summaries: DataFrame) -> DataFrame:
    """One summary per day from those of several batches."""
    return summaries.groupBy("transaction_date").agg(
        F.sum("txn_count").alias("txn_count"), F.hll_union_agg("accounts").alias("accounts"),
        F.hll_union_agg("counterparties").alias("counterparties"))


def rolling_active_parties(days: DataFrame, length: int = ACTIVE_DAYS) -> DataFrame:
    """For each day the transactions, and about how many accounts and counterparties took part, in the `length` days that end with it.

    `days` has one summary per day. A party active on several days counts once.
    """
    placed = days.withColumn("_day", F.unix_date("transaction_date").cast("long")).withColumn("_us", F.col("_day") * MICROS_PER_DAY)
    frame = Window.partitionBy("_bucket").orderBy("_day").rangeBetween(1 - length, 0)
    return with_window_buckets(placed, "_us", length * MICROS_PER_DAY).select(
        "_owner", "transaction_date", F.sum("txn_count").over(frame).alias("txn_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts").over(frame)).alias("approx_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("counterparties").over(frame)).alias("approx_counterparties"),
    ).where("_owner").drop("_owner")
