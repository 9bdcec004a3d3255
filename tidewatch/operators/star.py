"""Gold star schema: dimensions, facts and exclusion logs.

Dimensions and the transaction fact are merged with the previous run's
tables (`prev=None` on a first run). Surrogate keys hash natural keys, so a
rerun gives every existing row the key it had. Small dimensions (calendar,
geography, rules) are broadcast after a size check; accounts and customers
are joined by shuffle or by adaptive broadcast when they turn out small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.config import AS_OF, CALENDAR_DAYS_FORWARD, CALENDAR_MONTHS_BACK, REGIONS, SLA_DAYS, UNMAPPED_REGION
from tidewatch.functions.keys import surrogate_key
from tidewatch.operators.common import bounded_broadcast
from tidewatch.operators.merge import insert_missing, update_where, upsert

EXCLUDED_WATCHLIST_REASON = "country has no geography row"
EXCLUDED_DUPLICATE_ACCOUNT_REASON = "lost duplicate account ranking"
EXCLUDED_ORPHAN_TRANSACTION_REASON = "account not in account dimension"
EXCLUDED_ORPHAN_ALERT_REASON = "account not in account dimension"


def _logged(df: DataFrame, reason: str, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn("exclusion_reason", F.lit(reason)).withColumn(
        "logged_at", F.lit(run_ts).cast("timestamp_ntz")
    )


# ------------------------------------------------------------------ calendar

def dim_date(spark: SparkSession, as_of: dt.date = AS_OF, prev: DataFrame | None = None) -> DataFrame:
    """One row per day from 18 months before `as_of` to 95 days after it."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.add_months(F.lit(as_of), -CALENDAR_MONTHS_BACK),
                             F.date_add(F.lit(as_of), CALENDAR_DAYS_FORWARD))).alias("full_date")
    )
    cal = days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        (F.col("full_date") == F.last_day("full_date")).alias("is_month_end"),
        ((F.col("full_date") == F.last_day("full_date")) & (F.month("full_date") % 3 == 0)).alias("is_quarter_end"),
    )
    return insert_missing(prev, cal, ["date_key"])


# ----------------------------------------------------------------- geography

def region_of(country) -> F.Column:
    out = F
    for region, spellings in REGIONS.items():
        out = out.when(country.isin(*spellings), F.lit(region))
    return out.otherwise(F.lit(UNMAPPED_REGION))


def dim_geography(txns: DataFrame, countries: DataFrame, watchlist: DataFrame,
                  prev: DataFrame | None = None) -> DataFrame:
    """Counterparty countries with region and risk flags, upserted on country.

    A match updates region and the high-risk flag; the sanctioned flag is then
    set for watchlist countries and never cleared.
    """
    listed = bounded_broadcast(countries.select(F.col("country").alias("_listed")).distinct())
    seen = txns.select(F.col("counterparty_country_standardized").alias("country")).distinct()
    source = seen.join(listed, seen["country"] == listed["_listed"], "left").select(
        surrogate_key("country").alias("geo_key"),
        "country",
        region_of(F.col("country")).alias("region"),
        F.col("_listed").isNotNull().alias("is_high_risk_country"),
        F.lit(False).alias("is_sanctioned_country"),
    )
    geo = upsert(prev, source, ["country"], ["region", "is_high_risk_country"])
    return mark_sanctioned(geo, watchlist)


def mark_sanctioned(geo: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Set `is_sanctioned_country` for countries on the watchlist; earlier marks stay."""
    sanctioned = watchlist.where(F.col("country_standardized").isNotNull()).select(
        F.col("country_standardized").alias("country")
    )
    return update_where(geo, sanctioned, ["country"], {"is_sanctioned_country": F.lit(True)})


# --------------------------------------------------------------------- rules

def dim_rule(raw_rule: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Rules upserted on rule_id; a match updates name and thresholds but keeps its type."""
    source = raw_rule.select(
        surrogate_key("rule_id").alias("rule_key"), "rule_id", "rule_name", "rule_type", "threshold_params"
    )
    return upsert(prev, source, ["rule_id"], ["rule_name", "threshold_params"])


# ----------------------------------------------------------------- watchlist

def _watchlist_with_geo(watchlist: DataFrame, geo: DataFrame) -> DataFrame:
    g = bounded_broadcast(geo.select(F.col("country").alias("_geo_country"), "geo_key"))
    return watchlist.join(g, watchlist["country_standardized"] == g["_geo_country"], "inner")


def dim_watchlist(watchlist: DataFrame, geo: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Listed entities whose country has a geography row; later runs add unseen names only.

    The key hashes name, country, program and the occurrence number among
    identical rows, so namesakes and repeated rows keep distinct keys.
    """
    src = _watchlist_with_geo(watchlist, geo)
    occurrence = F.row_number().over(
        Window.partitionBy("entity_name_standardized", "country_standardized", "program").orderBy("watchlist_id")
    )
    rows = src.withColumn("_occ", occurrence).select(
        surrogate_key("entity_name_standardized", "country_standardized", "program", "_occ").alias("watchlist_key"),
        "entity_name_standardized",
        F.col("country_standardized").alias("country"),
        "geo_key",
        "program",
    )
    return insert_missing(prev, rows, ["entity_name_standardized"])


def excluded_watchlist_entities(watchlist: DataFrame, geo: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Listed entities left out of the watchlist dimension for lack of a geography row."""
    g = bounded_broadcast(geo.select(F.col("country").alias("_geo_country")))
    left = watchlist.join(g, watchlist["country_standardized"] == g["_geo_country"], "left_anti")
    return _logged(left.select("entity_name_standardized", "country_standardized", "program"),
                   EXCLUDED_WATCHLIST_REASON, run_ts)


# ------------------------------------------------------------------ customer

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "risk_rating", "pep_flag", "country_standardized", "business_type",
    "customer_base_risk_score", "effective_date", "end_date", "is_current",
]


def dim_customer_scd2(customers: DataFrame, base_risk: DataFrame, as_of: dt.date = AS_OF,
                      prev: DataFrame | None = None) -> DataFrame:
    """Type-2 customer dimension versioned on risk rating.

    A current row whose rating differs from the incoming one (both non-NULL)
    is closed at `as_of`; every incoming customer then without a current row
    gets a new current row from `as_of`. Keys hash (customer, version number).
    """
    incoming = customers.join(base_risk, "customer_id_resolved", "left").select(
        F.col("customer_id_resolved").alias("customer_id"),
        "risk_rating",
        "pep_flag",
        "country_standardized",
        F.col("occupation_business_type").alias("business_type"),
        F.col("customer_base_risk_score").cast("decimal(5,2)").alias("customer_base_risk_score"),
    )
    if prev is None:
        history = None
        versions = incoming.select("customer_id").withColumn("_version", F.lit(1))
    else:
        inc = incoming.select("customer_id", F.col("risk_rating").alias("_new_rating"))
        changed = prev.alias("p").join(inc, "customer_id", "left").withColumn(
            "_close",
            F.col("is_current") & F.col("risk_rating").isNotNull() & F.col("_new_rating").isNotNull()
            & (F.col("risk_rating") != F.col("_new_rating")),
        )
        history = changed.select(*[
            F.when(F.col("_close"), F.lit(as_of)).otherwise(F.col("end_date")).alias("end_date") if c == "end_date"
            else F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current") if c == "is_current"
            else F.col(c)
            for c in DIM_CUSTOMER_COLUMNS
        ])
        versions = prev.groupBy("customer_id").agg((F.count(F.lit(1)) + 1).alias("_version"))
    if history is None:
        openers = incoming
    else:
        openers = incoming.join(history.where(F.col("is_current")).select("customer_id"), "customer_id", "left_anti")
    opened = openers.join(versions, "customer_id", "left").select(
        surrogate_key("customer_id", F.coalesce(F.col("_version"), F.lit(1))).alias("customer_key"),
        "customer_id", "risk_rating", "pep_flag", "country_standardized", "business_type",
        "customer_base_risk_score",
        F.lit(as_of).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return opened if history is None else history.unionByName(opened)


# ------------------------------------------------------------------- account

DIM_ACCOUNT_COLUMNS = ["account_key", "account_id", "customer_key", "customer_id", "account_type",
                       "is_new_account_flag", "status"]


def dim_account(ranked: DataFrame, dim_customer: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Surviving account rows linked to their customer's current version, upserted on account_id."""
    current = dim_customer.where(F.col("is_current")).select(
        "customer_key", F.col("customer_id").alias("customer_id_resolved")
    )
    source = ranked.where(F.col("rn") == 1).join(current, "customer_id_resolved", "inner").select(
        surrogate_key("account_id").alias("account_key"),
        "account_id",
        "customer_key",
        F.col("customer_id_resolved").alias("customer_id"),
        "account_type",
        "is_new_account_flag",
        "status",
    )
    return upsert(prev, source, ["account_id"], ["customer_key", "customer_id", "is_new_account_flag", "status"])


def excluded_duplicate_accounts(ranked: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Account rows that lost the duplicate-account ranking."""
    return _logged(
        ranked.where(F.col("rn") > 1).select("account_id", "customer_id_resolved", "account_type", "status"),
        EXCLUDED_DUPLICATE_ACCOUNT_REASON, run_ts,
    )


# ---------------------------------------------------------------------- facts

FACT_TRANSACTION_COLUMNS = ["transaction_key", "account_key", "account_id", "geo_key", "country", "date_key",
                            "amount_usd", "channel", "direction", "structuring_flag", "rapid_movement_flag"]


def _hit_ids(hits: DataFrame, flag: str) -> DataFrame:
    return hits.select(F.col("transaction_id").alias(f"_{flag}_id")).distinct().withColumn(flag, F.lit(True))


def fact_transactions(txns: DataFrame, dim_account_df: DataFrame, geo: DataFrame, calendar: DataFrame,
                      structuring_hits: DataFrame, rapid_hits: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Transactions with account, geography and date keys and the two pattern flags.

    Rows whose account, country (NULL never matches) or date is missing from
    the dimensions drop out; orphan accounts are logged separately. A flag is
    set on the transaction ID of a structuring or rapid-movement hit. On a
    rerun, known keys update only the flags and new keys are inserted.
    """
    acct = dim_account_df.select("account_id", "account_key")
    g = bounded_broadcast(geo.where(F.col("country").isNotNull()).select("geo_key", "country"))
    cal = bounded_broadcast(calendar.select("date_key", F.col("full_date").alias("transaction_date")))
    s_ids, r_ids = _hit_ids(structuring_hits, "structuring_flag"), _hit_ids(rapid_hits, "rapid_movement_flag")
    base = (
        txns.join(acct, "account_id", "inner")
        .join(g, txns["counterparty_country_standardized"] == g["country"], "inner")
        .join(cal, "transaction_date", "inner")
    )
    flagged = base.join(s_ids, base["transaction_id"] == s_ids["_structuring_flag_id"], "left").join(
        r_ids, base["transaction_id"] == r_ids["_rapid_movement_flag_id"], "left"
    )
    source = flagged.select(
        F.col("transaction_id").alias("transaction_key"), "account_key", "account_id", "geo_key", "country",
        "date_key", "amount_usd", "channel", "direction",
        F.coalesce("structuring_flag", F.lit(False)).alias("structuring_flag"),
        F.coalesce("rapid_movement_flag", F.lit(False)).alias("rapid_movement_flag"),
    )
    if prev is None:
        return source
    rows = prev.select(*FACT_TRANSACTION_COLUMNS, F.lit(True).alias("_held")).unionByName(source.withColumn("_held", F.lit(False)))
    same_key = Window.partitionBy("transaction_key")
    has_key = F.col("transaction_key").isNotNull()
    flags = {c: F.bool_or(F.when(~F.col("_held") & has_key, F.col(c))).over(same_key) for c in ("structuring_flag", "rapid_movement_flag")}
    merged = rows.select("*", (F.bool_or("_held").over(same_key) & has_key).alias("_known"), *(f.alias(f"_{c}") for c, f in flags.items()))
    return merged.where(F.col("_held") | ~F.col("_known")).select(*(
        F.coalesce(f"_{c}", c).alias(c) if c in flags else F.col(c) for c in FACT_TRANSACTION_COLUMNS))


def excluded_orphan_transactions(txns: DataFrame, dim_account_df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Silver transactions whose account is not in the account dimension."""
    orphans = txns.join(dim_account_df.select("account_id"), "account_id", "left_anti")
    return _logged(orphans.select("transaction_id", "account_id", "amount_usd", "transaction_date"),
                   EXCLUDED_ORPHAN_TRANSACTION_REASON, run_ts)


def excluded_orphan_alerts(alerts: DataFrame, dim_account_df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Alerts whose account is not in the account dimension."""
    orphans = alerts.join(dim_account_df.select("account_id"), "account_id", "left_anti")
    return _logged(orphans.select("alert_id", "rule_id", "account_id", "transaction_id", "alert_date", "risk_score"),
                   EXCLUDED_ORPHAN_ALERT_REASON, run_ts)


FACT_ALERT_COLUMNS = ["alert_key", "account_key", "account_id", "rule_key", "rule_id", "date_key", "alert_date",
                      "disposition_date_key", "disposition_date", "geo_key", "country", "risk_score",
                      "alert_to_sar_flag", "is_sla_overdue_flag", "time_to_disposition_days", "disposition"]


def fact_alerts(alerts: DataFrame, dim_account_df: DataFrame, rules: DataFrame, calendar: DataFrame,
                txns: DataFrame, geo: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Alert fact: account, rule and both dates must resolve; geography comes through the transaction."""
    acct = dim_account_df.select("account_id", "account_key")
    r = bounded_broadcast(rules.select("rule_id", "rule_key"))
    alert_day = bounded_broadcast(calendar.select(F.col("full_date").alias("alert_date"), "date_key"))
    close_day = bounded_broadcast(calendar.select(F.col("full_date").alias("disposition_date"),
                                                  F.col("date_key").alias("disposition_date_key")))
    g = bounded_broadcast(geo.where(F.col("country").isNotNull()).select("geo_key", F.col("country").alias("_geo_country")))
    alert_ids = alerts.select(F.col("transaction_id").alias("_txn_id")).distinct()
    where = txns.select(F.col("transaction_id").alias("_txn_id"),
                        F.col("counterparty_country_standardized").alias("_txn_country")).join(
        alert_ids, "_txn_id", "left_semi")
    base = (
        alerts.join(acct, "account_id", "inner")
        .join(r, "rule_id", "inner")
        .join(alert_day, "alert_date", "inner")
        .join(close_day, "disposition_date", "inner")
    )
    located = base.join(where, base["transaction_id"] == where["_txn_id"], "left")
    located = located.join(g, located["_txn_country"] == g["_geo_country"], "left")
    days = F.datediff("disposition_date", "alert_date")
    return located.select(
        F.col("alert_id").alias("alert_key"), "account_key", "account_id", "rule_key", "rule_id", "date_key",
        "alert_date", "disposition_date_key", "disposition_date", "geo_key",
        F.col("_geo_country").alias("country"), "risk_score",
        (F.col("disposition") == "sar_filed").alias("alert_to_sar_flag"),
        (days > sla_days).alias("is_sla_overdue_flag"),
        days.cast("int").alias("time_to_disposition_days"),
        "disposition",
    )


def fact_customer_risk_snapshot(fact_alerts_df: DataFrame, dim_account_df: DataFrame, dim_customer: DataFrame,
                                prev: DataFrame | None = None) -> DataFrame:
    """Per customer and month-end alert date: base score and running count of such SAR alerts."""
    month_end = fact_alerts_df.where(F.col("alert_date") == F.last_day("alert_date"))
    current = dim_customer.where(F.col("is_current")).select("customer_id", "customer_base_risk_score")
    linked = month_end.join(dim_account_df.select("account_id", "customer_id"), "account_id", "inner").join(
        current, "customer_id", "inner"
    )
    per_day = linked.groupBy("customer_id", "alert_date").agg(
        F.count_if(F.col("alert_to_sar_flag")).alias("_sars"),
        F.min("customer_base_risk_score").alias("customer_risk_score"),
    )
    running = Window.partitionBy("customer_id").orderBy("alert_date").rowsBetween(Window.unboundedPreceding, 0)
    snap = per_day.select(
        "customer_id",
        F.date_format("alert_date", "yyyyMMdd").cast("int").alias("date_key"),
        F.col("customer_risk_score").cast("decimal(5,2)").alias("customer_risk_score"),
        F.sum("_sars").over(running).cast("long").alias("cumulative_sar_count"),
    )
    return insert_missing(prev, snap, ["customer_id", "date_key"])
