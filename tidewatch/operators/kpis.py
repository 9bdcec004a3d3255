"""Compliance KPIs over the star schema.

Each KPI aggregates the large fact tables first (per day, country or
account) and only then joins the small results to dimensions, so no join
fans out fact rows. Percentages round to 2 places, averages to 1.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.config import AS_OF
from tidewatch.operators.common import bounded_broadcast


def _pct(n: Column, d: Column, places: int = 2, dtype: str = "decimal(10,2)") -> Column:
    return F.round(F.lit(Decimal("100.0")) * n / F.nullif(d, F.lit(0)), places).cast(dtype)


def alert_funnel(fact_txn: DataFrame, fact_alerts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month, empty months included: transactions, alerts, SARs and ratios."""
    txn_day = fact_txn.groupBy("date_key").agg(F.count(F.lit(1)).alias("_txn"))
    alert_day = fact_alerts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_alerts"), F.count_if(F.col("alert_to_sar_flag")).alias("_sars")
    )
    cal = calendar.select("date_key", "year", "month")
    monthly = (
        cal.join(txn_day, "date_key", "left").join(alert_day, "date_key", "left")
        .groupBy("year", "month")
        .agg(
            F.sum(F.coalesce("_txn", F.lit(0))).cast("long").alias("transaction_count"),
            F.sum(F.coalesce("_alerts", F.lit(0))).cast("long").alias("alert_count"),
            F.sum(F.coalesce("_sars", F.lit(0))).cast("long").alias("sar_count"),
        )
    )
    return monthly.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "transaction_count", "alert_count", "sar_count",
        _pct(F.col("sar_count"), F.col("alert_count")).alias("alert_to_sar_conversion_pct"),
        F.round(F.col("transaction_count").cast("decimal(20,0)") / F.nullif(F.col("alert_count"), F.lit(0)), 0)
        .cast("decimal(20,0)").alias("transaction_to_alert_ratio"),
    ).orderBy("year", "month")


def sla_compliance(fact_alerts: DataFrame, today: dt.date = AS_OF) -> DataFrame:
    """Per disposition month up to `today`: disposals, overdue count, compliance and mean days."""
    done = fact_alerts.where(F.col("disposition_date") <= F.lit(today))
    g = done.groupBy(F.year("disposition_date").alias("year"), F.month("disposition_date").alias("month")).agg(
        F.count(F.lit(1)).alias("disposed_alert_count"),
        F.count_if(F.col("is_sla_overdue_flag")).alias("overdue_count"),
        F.avg("time_to_disposition_days").alias("_avg_days"),
    )
    return g.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "disposed_alert_count", "overdue_count",
        _pct(F.col("disposed_alert_count") - F.col("overdue_count"), F.col("disposed_alert_count"))
        .alias("sla_compliance_pct"),
        F.round("_avg_days", 1).cast("decimal(10,1)").alias("avg_days_to_disposition"),
    ).orderBy("year", "month")


def disposition_breakdown(fact_alerts: DataFrame, dim_rule: DataFrame) -> DataFrame:
    """Alerts and SARs per rule name."""
    per_rule = fact_alerts.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("alert_to_sar_flag")).alias("_s")
    )
    rules = bounded_broadcast(dim_rule.select("rule_id", "rule_name"))
    return per_rule.join(rules, "rule_id", "inner").groupBy("rule_name").agg(
        F.sum("_n").cast("long").alias("alert_count"), F.sum("_s").cast("long").alias("sar_count")
    )


def rule_performance(fact_alerts: DataFrame, dim_rule: DataFrame) -> DataFrame:
    """Per rule: volume, false-positive and SAR rates, mean score and mean days to disposition.

    A false positive is an alert that is neither SAR-flagged nor dispositioned
    as a true positive.
    """
    per_rule = fact_alerts.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_if(~F.col("alert_to_sar_flag") & ~F.coalesce(F.col("disposition") == "true_positive", F.lit(False)))
        .alias("_fp"),
        F.count_if(F.col("alert_to_sar_flag")).alias("_sar"),
        F.avg("risk_score").alias("_score"),
        F.avg("time_to_disposition_days").alias("_days"),
    )
    rules = bounded_broadcast(dim_rule.select("rule_id", "rule_name", "rule_type"))
    return per_rule.join(rules, "rule_id", "inner").select(
        "rule_id", "rule_name", "rule_type", "alert_count",
        _pct(F.col("_fp"), F.col("alert_count")).alias("false_positive_rate_pct"),
        _pct(F.col("_sar"), F.col("alert_count")).alias("sar_conversion_rate_pct"),
        F.round("_score", 1).cast("decimal(10,1)").alias("avg_risk_score"),
        F.round("_days", 1).cast("decimal(10,1)").alias("avg_time_to_disposition_days"),
    ).orderBy(F.col("false_positive_rate_pct").desc_nulls_last(), "rule_id")


def structuring_detection_hit_rate(fact_txn: DataFrame) -> DataFrame:
    """Distinct active accounts and those with a structuring-flagged transaction."""
    per_account = fact_txn.groupBy("account_id").agg(F.bool_or("structuring_flag").alias("_s"))
    return per_account.agg(
        F.count(F.lit(1)).cast("long").alias("total_active_accounts"),
        F.count_if(F.col("_s")).cast("long").alias("accounts_with_structuring_pattern"),
    )


def geo_risk_summary(fact_txn: DataFrame, fact_alerts: DataFrame, geo: DataFrame) -> DataFrame:
    """Per geography row: transactions, alerts and alerts per 100 transactions."""
    t = fact_txn.groupBy("geo_key").agg(F.count(F.lit(1)).alias("_t"))
    a = fact_alerts.where(F.col("geo_key").isNotNull()).groupBy("geo_key").agg(F.count(F.lit(1)).alias("_a"))
    joined = geo.join(t, "geo_key", "left").join(a, "geo_key", "left")
    return joined.select(
        "country", "region", "is_high_risk_country", "is_sanctioned_country",
        F.coalesce("_t", F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce("_a", F.lit(0)).cast("long").alias("alert_count"),
        _pct(F.coalesce("_a", F.lit(0)), F.coalesce("_t", F.lit(0))).alias("alerts_per_100_txn"),
    ).orderBy(F.col("alerts_per_100_txn").desc_nulls_last(), F.col("country").asc_nulls_last())


def geo_region_summary(geo_summary: DataFrame) -> DataFrame:
    """Per region: countries, high-risk countries, transactions, alerts and the ratio of sums."""
    g = geo_summary.groupBy("region").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.count_if(F.col("is_high_risk_country")).alias("high_risk_country_count"),
        F.sum("transaction_count").cast("long").alias("transaction_count"),
        F.sum("alert_count").cast("long").alias("alert_count"),
    )
    return g.select(
        "region", "country_count", "high_risk_country_count", "transaction_count", "alert_count",
        _pct(F.col("alert_count"), F.col("transaction_count")).alias("alerts_per_100_txn"),
    ).orderBy(F.col("alerts_per_100_txn").desc_nulls_last(), "region")


def _alerts_per_account(fact_alerts: DataFrame) -> DataFrame:
    return fact_alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_alert_rows"), F.countDistinct("alert_key").alias("_alert_keys")
    )


def segment_concentration(dim_customer: DataFrame, dim_account: DataFrame, fact_alerts: DataFrame) -> DataFrame:
    """Share of current customers and of alert rows per (risk rating, PEP flag) segment."""
    current = dim_customer.where(F.col("is_current")).select("customer_id", "risk_rating", "pep_flag")
    per_customer = (
        dim_account.select("account_id", "customer_id")
        .join(_alerts_per_account(fact_alerts), "account_id", "inner")
        .groupBy("customer_id").agg(F.sum("_alert_rows").alias("_alerts"))
    )
    seg = current.join(per_customer, "customer_id", "left").groupBy("risk_rating", "pep_flag").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum(F.coalesce("_alerts", F.lit(0))).cast("long").alias("alert_count")
    )
    totals = F.broadcast(current.agg(F.count(F.lit(1)).alias("_all_customers")).crossJoin(
        fact_alerts.agg(F.count(F.lit(1)).alias("_all_alerts"))))
    return seg.crossJoin(totals).select(
        "risk_rating", "pep_flag", "customer_count",
        _pct(F.col("customer_count"), F.col("_all_customers")).alias("pct_of_customers"),
        "alert_count",
        _pct(F.col("alert_count"), F.col("_all_alerts")).alias("pct_of_alerts"),
    ).orderBy(F.col("pct_of_alerts").desc_nulls_last(), "risk_rating", "pep_flag")


def new_account_alert_rate(dim_account: DataFrame, fact_alerts: DataFrame) -> DataFrame:
    """Per new-account flag (NULL included): accounts, distinct alerts and alerts per 100 accounts."""
    g = dim_account.select("account_id", "is_new_account_flag").join(
        _alerts_per_account(fact_alerts), "account_id", "left"
    ).groupBy("is_new_account_flag").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum(F.coalesce("_alert_keys", F.lit(0))).cast("long").alias("alert_count"),
    )
    return g.select("is_new_account_flag", "account_count", "alert_count",
                    _pct(F.col("alert_count"), F.col("account_count")).alias("alerts_per_100_accounts"))


def account_structuring_flag(dim_account: DataFrame, fact_txn: DataFrame) -> DataFrame:
    """Per account with transactions: whether any of them carries the structuring flag."""
    per_account = fact_txn.groupBy("account_id").agg(F.bool_or("structuring_flag").alias("structuring_flag"))
    return per_account.join(dim_account.select("account_id"), "account_id", "left_semi").select(
        "account_id", F.coalesce("structuring_flag", F.lit(False)).alias("structuring_flag")
    )


def alert_pep_flag(fact_alerts: DataFrame, dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each alert row with the PEP flag of its account's current customer."""
    current = dim_customer.where(F.col("is_current")).select("customer_id", "pep_flag")
    owners = dim_account.select("account_id", "customer_id").join(current, "customer_id", "inner")
    return fact_alerts.select("alert_key", "account_id").join(owners, "account_id", "inner").select("alert_key", "pep_flag")


def account_alert_rate(dim_account: DataFrame, fact_alerts: DataFrame) -> DataFrame:
    """Per new-account flag: accounts, accounts with an alert and their share (4 places).

    Alerted accounts are matched back to their group by flag value, so the
    NULL group never matches and shows 0.
    """
    accounts = dim_account.select("account_id", "is_new_account_flag")
    totals = accounts.groupBy("is_new_account_flag").agg(F.countDistinct("account_id").alias("total_accounts"))
    alerted = (
        accounts.join(fact_alerts.select("account_id").distinct(), "account_id", "left_semi")
        .groupBy("is_new_account_flag").agg(F.countDistinct("account_id").alias("_alerted"))
    )
    j = totals.join(alerted, "is_new_account_flag", "left")
    return j.select(
        "is_new_account_flag", "total_accounts",
        F.coalesce("_alerted", F.lit(0)).cast("long").alias("alerted_accounts"),
        F.round(F.coalesce("_alerted", F.lit(0)).cast("decimal(20,0)") / F.nullif(F.col("total_accounts"), F.lit(0)), 4)
        .cast("decimal(10,4)").alias("new_account_alert_rate"),
    )


def disposition_mix(alerts: DataFrame) -> DataFrame:
    """Count and share (1 place) of alerts per disposition."""
    g = alerts.groupBy("disposition").agg(F.count(F.lit(1)).alias("alert_count"))
    total = F.sum("alert_count").over(Window.partitionBy())
    return g.select("disposition", "alert_count", _pct(F.col("alert_count"), total, 1, "decimal(10,1)").alias("pct"))


KPI_VIEWS = (
    "alert_funnel", "sla_compliance", "disposition_breakdown", "rule_performance", "structuring_detection_hit_rate",
    "geo_risk_summary", "geo_region_summary", "segment_concentration", "new_account_alert_rate",
    "account_structuring_flag", "alert_pep_flag", "account_alert_rate",
)


def register_views(spark: SparkSession, kpis: dict[str, DataFrame]) -> DataFrame:
    """Register each KPI as temp view `vw_<name>` and return (view_name, row_count) per view."""
    counts = []
    for name in KPI_VIEWS:
        view = f"vw_{name}"
        kpis[name].createOrReplaceTempView(view)
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), "row_count"))
    return reduce(lambda a, b: a.unionByName(b), counts)
