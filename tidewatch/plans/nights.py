"""Two successive nights of the star-schema load, replayed from one set of feeds.

The first night sees what had been delivered by then, the second one sees all
and merges with the tables that the first one stored. The report compares the
two stored versions of every table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.analytics import parse_load_timestamp
from tidewatch.plans.monitoring import MonitoringRun, monitoring_run
from tidewatch.session import checkpoint_root

# Stored tables by the name of the job that loads them.
LOADED = {"dim_geography": "dim_geography", "dim_rule": "dim_rule", "dim_watchlist": "dim_watchlist",
          "dim_customer_scd2": "dim_customer", "dim_account": "dim_account", "fact_transactions": "fact_transactions"}

# Surrogate key and, as SQL, natural key of the dimensions whose rows have one.
NATURAL_KEYS = {
    "dim_geography": ("geo_key", "country"),
    "dim_rule": ("rule_key", "rule_id"),
    "dim_customer_scd2": ("customer_key", "concat_ws('|', customer_id, date_format(effective_date, 'yyyy-MM-dd'))"),
    "dim_account": ("account_key", "account_id"),
}


class EarlierNight(MonitoringRun):
    """A run that sees the transactions loaded up to the end of `as_of`, and each customer as first delivered."""

    def raw(self, name: str) -> DataFrame:
        rows = super().raw(name)
        if name == "raw_transactions":
            return rows.where(parse_load_timestamp(F.col("load_timestamp")) < F.lit(self.as_of + dt.timedelta(days=1)))
        if name == "raw_customer":
            first = rows.groupBy(F.col("customer_id").alias("_id")).agg(F.min("load_timestamp").alias("_first"))
            return rows.join(first, (F.col("customer_id") == F.col("_id")) & (F.col("load_timestamp") == F.col("_first"))).select(
                *rows.columns)
        return rows


class NextNight(MonitoringRun):
    """A run whose silver tables and hits are those of `day`, and whose star schema is merged with that of `prev`."""

    def __init__(self, day: MonitoringRun, prev: MonitoringRun):
        root = f"{prev.store.root}-next-{day.store.root.rsplit('/', 1)[-1]}"
        super().__init__(day.spark, day.source_dir, run_dir=root, as_of=day.as_of, seed=day.seed, prev=prev)
        self.day = day

    def _t(self, name, build, partition_by=None) -> DataFrame:
        own = name.startswith(("gold/dim_", "gold/fact_"))
        return (self.store if own else self.day.store).table(name, build, partition_by)


def two_nights(spark: SparkSession, source_dir: str) -> tuple[MonitoringRun, MonitoringRun]:
    """The night before the monitoring date and that of the date itself."""
    day = monitoring_run(spark, source_dir)
    before = day.as_of - dt.timedelta(days=1)
    root = f"{checkpoint_root(spark)}/tidewatch-nights/{day.store.root.rsplit('/', 1)[-1]}-{before.isoformat()}"
    earlier = EarlierNight(spark, source_dir, run_dir=root, as_of=before, seed=day.seed)
    return earlier, NextNight(day, earlier)


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a table that never loses a row: rows in each, rows added, earlier rows with a changed value.

    Rows are matched as a whole, so repeated rows and rows without a key count right.
    """
    versions = before.select(F.struct(*before.columns).alias("_row"), F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(F.struct(*before.columns).alias("_row"), F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    # both hashes of a row agree by chance only once in 2**128 pairs
    rows = versions.groupBy(F.xxhash64("_row").alias("_a"), F.xxhash64(F.lit(1), "_row").alias("_b")).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    return rows.agg(
        F.coalesce(F.sum("_old"), F.lit(0)).alias("rows_night1"), F.coalesce(F.sum("_new"), F.lit(0)).alias("rows_night2"),
        F.coalesce(F.sum("_new") - F.sum("_old"), F.lit(0)).alias("new_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))), F.lit(0)).alias("changed_rows"))


def two_night_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each star-schema table kept, changed and gained on the second of two nights."""
    first, second = two_nights(spark, source_dir)
    reports = [version_changes(getattr(first, table), getattr(second, table)).select(F.lit(job).alias("table_name"), "*")
               for job, table in LOADED.items()]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def stable_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surrogate key of every dimension row after each of two nights; null before the row existed."""
    first, second = two_nights(spark, source_dir)
    out = None
    for job, (key, natural) in NATURAL_KEYS.items():
        then = getattr(first, LOADED[job]).select(F.expr(natural).alias("_natural"), F.col(key).alias("key_night1"))
        now = getattr(second, LOADED[job]).select(F.expr(natural).alias("natural_key"), F.col(key).alias("key_night2"))
        keys = now.join(then, F.col("natural_key").eqNullSafe(F.col("_natural")), "left").select(
            F.lit(job).alias("table_name"), "natural_key", "key_night1", "key_night2")
        out = keys if out is None else out.unionByName(keys)
    return out
