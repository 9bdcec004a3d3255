"""Incremental refresh of silver transactions as load batches arrive.

Features of a transaction (7-day velocity, day gap) depend only on its
account's rows of the week before and on the row before it. A batch thus
changes stored rows only in the weeks for which it brings rows of their
account, and in the next week with rows after each of these. Only those weeks
are read again, with the week before them as context, and their new features
are added to a change log; the current table keeps the latest features of
every row. Batches are written write-once and skipped when already complete,
so a stopped refresh resumes where it stopped and no batch is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import VELOCITY_WINDOW_DAYS
from tidewatch.operators.analytics import parse_load_timestamp
from tidewatch.operators.cleanse import GAP_TIE_BREAK, add_velocity_and_gaps, flag_high_risk, type_transactions
from tidewatch.operators.common import MICROS_PER_DAY, epoch_micros
from tidewatch.sources.storage import TableStore

FEATURES = ["rolling_7day_txn_sum", "txn_count_velocity_7day", "days_since_last_txn"]
REFRESH_COLUMNS = ["transaction_id", "account_id", "transaction_timestamp", "amount_usd", *FEATURES,
                   "is_high_risk_counterparty_country"]
OWN_COLUMNS = [c for c in REFRESH_COLUMNS if c not in FEATURES]

# Number of the week that stands for rows without a time; before all others.
UNTIMED = -1_000_000

# Accounts fall into so many classes of 64 when looking for weeks to read again.
ACCOUNT_WORDS = 4096


def loaded_rows(raw_txns: DataFrame, countries: DataFrame, batch_format: str = "yyyy-MM") -> DataFrame:
    """Typed rows with a number of their own, the week they fall into and the batch that loads them."""
    typed = flag_high_risk(type_transactions(raw_txns, keep=["load_timestamp"]), countries)
    week = F.floor(epoch_micros(F.col("transaction_timestamp")) / F.lit(VELOCITY_WINDOW_DAYS * MICROS_PER_DAY)).cast("int")
    return typed.select(
        *dict.fromkeys([*OWN_COLUMNS, *GAP_TIE_BREAK]), F.monotonically_increasing_id().alias("_row"),
        F.coalesce(week, F.lit(UNTIMED)).alias("_week"),
        F.date_format(parse_load_timestamp(F.col("load_timestamp")), batch_format).alias("_batch"))


def refresh(store: TableStore, raw_txns: DataFrame, countries: DataFrame, batch_format: str = "yyyy-MM") -> DataFrame:
    """Apply every load batch in order (skipping finished ones) and return the current silver rows."""
    rows = store.table("incremental/loaded_rows", lambda: loaded_rows(raw_txns, countries, batch_format), ["_batch"])
    batches = [r["_batch"] for r in rows.select("_batch").distinct().orderBy(F.col("_batch").asc_nulls_last()).collect()]
    log = weeks = None
    for i, batch in enumerate(batches):
        new = rows.where(F.col("_batch").eqNullSafe(F.lit(batch)))
        old = rows.where(F.col("_batch") < batch if batch is not None else F.col("_batch").isNotNull())
        weeks = store.table(f"incremental/weeks={i:05d}", lambda: active_weeks(new, weeks))
        version = store.table(f"incremental/batch={i:05d}", lambda: new_features(new, old, weeks)).withColumn("_version", F.lit(i))
        log = version if log is None else log.unionByName(version)
    if log is None:
        return add_velocity_and_gaps(rows).select(*REFRESH_COLUMNS)
    changes = log.where(~F.col("_new")).groupBy("_row").agg(F.max(F.struct("_version", *FEATURES)).alias("_last"))
    return log.where("_new").join(changes, "_row", "left").select(
        *(F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in FEATURES else F.col(c)
          for c in REFRESH_COLUMNS))


def active_weeks(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """Each account's weeks with rows, and those of its earlier weeks that a batch of new rows must read again.

    `again` holds the weeks of the new rows and the next week with rows after
    each, whose features can change, and the last one before each as context.
    """
    found = new.groupBy("account_id").agg(F.collect_set("_week").alias("_found"))
    if known is None:
        known = found.select("account_id", F.col("_found").alias("weeks")).limit(0)
    none = F.array().cast("array<int>")
    both = known.select("account_id", "weeks").join(found, "account_id", "full").select(
        "account_id", F.coalesce("weeks", none).alias("_known"), F.coalesce("_found", none).alias("_found"))
    following = F.transform("_found", lambda w: F.array_min(F.filter("_known", lambda k: k > w)))
    leading = F.transform("_found", lambda w: F.array_max(F.filter("_known", lambda k: k < w)))
    changed = F.array_intersect("_known", F.concat("_found", following))
    context = F.array_except(F.array_intersect("_known", leading), changed)
    return both.select("account_id", F.array_union("_known", "_found").alias("weeks"), F.concat(
        F.transform(changed, lambda w: F.struct(w.alias("week"), F.lit(True).alias("changed"))),
        F.transform(context, lambda w: F.struct(w.alias("week"), F.lit(False).alias("changed")))).alias("again"))


def _rows_again(old: DataFrame, weeks: DataFrame) -> DataFrame:
    """The earlier rows in the weeks to read again, with `_changed`.

    A table of bits, whose size depends on the number of weeks only, first
    leaves out most other rows, so that these are never shuffled.
    """
    again = weeks.select("account_id", F.explode("again").alias("_again")).select(
        "account_id", F.col("_again.week").alias("_week"), F.col("_again.changed").alias("_changed"))
    place = F.pmod(F.xxhash64("account_id"), F.lit(64 * ACCOUNT_WORDS)).cast("int")
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63))
    marks = again.select("_week", word.alias("_word"), bit.alias("_bit")).groupBy("_week", "_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    likely = old.withColumn("_word", word).join(F.broadcast(marks), ["_week", "_word"]).where(F.getbit("_bits", bit) == 1)
    # context needs times and amounts only: no row of a changed week shares its time
    context = ("account_id", "transaction_timestamp", "amount_usd", "_changed")
    return likely.join(again, ["account_id", "_week"]).select(
        *(F.col(c) if c in context else F.when(F.col("_changed"), F.col(c)).alias(c) for c in [*old.columns, "_changed"]))


def new_features(new: DataFrame, old: DataFrame, weeks: DataFrame) -> DataFrame:
    """Features of the new rows, with their own columns, and of the earlier rows that they can change."""
    rows = new.withColumns({"_changed": F.lit(True), "_new": F.lit(True)}).unionByName(
        _rows_again(old, weeks).withColumn("_new", F.lit(False))).drop("_week", "_batch")
    return add_velocity_and_gaps(rows).where("_changed").select(
        "_row", "_new", *(F.when(F.col("_new"), F.col(c)).alias(c) for c in OWN_COLUMNS), *FEATURES)
