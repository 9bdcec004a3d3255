"""Customer base risk, account deduplication, alert scoring and dispositions."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import (
    BASE_RISK_WEIGHT,
    CASH_OCCUPATION_KEYWORDS,
    CASH_OCCUPATION_POINTS,
    DISPOSITION_DELAY_BANDS,
    DISPOSITION_SEED,
    HIGH_RISK_HOME_POINTS,
    MAX_RISK_SCORE,
    NEW_ACCOUNT_POINTS,
    OTHER_SEVERITY,
    PEP_POINTS,
    RATING_POINTS,
    RULE_SEVERITY,
    SAR_CUTOFF,
    TRUE_POSITIVE_CUTOFF,
    VELOCITY_WEIGHT,
)
from tidewatch.functions.keys import hash_key, stable_uniform
from tidewatch.operators.common import bounded_broadcast

CANDIDATE_COLUMNS = ["alert_id", "rule_id", "account_id", "transaction_id", "alert_date", "risk_score"]


def customer_base_risk(customers: DataFrame, accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Inherent risk per resolved customer: rating, PEP, listed home country, cash occupation, new account."""
    rating = reduce(
        lambda acc, kv: acc.when(F.col("risk_rating") == kv[0], F.lit(kv[1])), RATING_POINTS.items(), F
    ).otherwise(F.lit(0))
    occupation = F.lower(F.col("occupation_business_type"))
    cash_like = reduce(lambda a, b: a | b, [occupation.contains(k) for k in CASH_OCCUPATION_KEYWORDS])
    listed = bounded_broadcast(countries.select(F.col("country").alias("_home_listed")).distinct())
    new_owners = (
        accounts.where(F.col("is_new_account_flag"))
        .select(F.col("customer_id_resolved").alias("_new_owner"))
        .distinct()
    )
    c = customers.join(listed, customers["country_standardized"] == listed["_home_listed"], "left")
    c = c.join(new_owners, c["customer_id_resolved"] == new_owners["_new_owner"], "left")
    score = (
        rating
        + F.when(F.col("pep_flag"), F.lit(PEP_POINTS)).otherwise(F.lit(0))
        + F.when(F.col("_home_listed").isNotNull(), F.lit(HIGH_RISK_HOME_POINTS)).otherwise(F.lit(0))
        + F.when(cash_like, F.lit(CASH_OCCUPATION_POINTS)).otherwise(F.lit(0))
        + F.when(F.col("_new_owner").isNotNull(), F.lit(NEW_ACCOUNT_POINTS)).otherwise(F.lit(0))
    )
    return c.select("customer_id_resolved", score.cast("int").alias("customer_base_risk_score"))


def rank_accounts(accounts: DataFrame) -> DataFrame:
    """Rank rows sharing an account ID: newest open date (NULL last), then owner, type and status.

    An account ID repeats only a few times, so the per-ID window is small.
    """
    w = Window.partitionBy("account_id").orderBy(
        F.col("open_date").desc_nulls_last(),
        F.col("customer_id_resolved").asc_nulls_last(),
        F.col("account_type").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    )
    return accounts.withColumn("rn", F.row_number().over(w))


def severity(rule_type_col) -> F.Column:
    out = F
    for rule_type, weight in RULE_SEVERITY.items():
        out = out.when(rule_type_col == rule_type, F.lit(weight))
    return out.otherwise(F.lit(OTHER_SEVERITY))


def rule_severity(rules: DataFrame) -> DataFrame:
    """Severity weight of each configured rule by its (exact, case-sensitive) type."""
    return rules.select("rule_id", "rule_type", severity(F.col("rule_type")).cast("int").alias("rule_severity"))


def union_hits(*hits: DataFrame) -> DataFrame:
    """Stack rule hits; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), [h.select("rule_id", "account_id", "transaction_id", "alert_date") for h in hits])


def score_alerts(hits: DataFrame, rules: DataFrame, ranked_accounts: DataFrame, base_risk: DataFrame,
                 txns: DataFrame) -> DataFrame:
    """Alert candidates with a 0-100 score: severity + 0.2 * owner base risk + 2 * 7-day count.

    The owner is the surviving (rank 1) row of the account, so duplicated
    account rows never duplicate alerts. Each hit meets every transaction row
    with its ID; a hit without one scores velocity 0. Transactions are first
    narrowed to the hit IDs (a broadcast semi-join when hits are few), and
    only the two columns needed are carried.
    """
    sev = bounded_broadcast(rule_severity(rules).select("rule_id", "rule_severity"))
    owners = ranked_accounts.where(F.col("rn") == 1).select("account_id", "customer_id_resolved")
    hit_ids = hits.select("transaction_id").distinct()
    velocity = txns.select("transaction_id", "txn_count_velocity_7day").join(hit_ids, "transaction_id", "left_semi")
    scored = (
        hits.join(sev, "rule_id", "left")
        .join(owners, "account_id", "left")
        .join(base_risk, "customer_id_resolved", "left")
        .join(velocity, "transaction_id", "left")
    )
    raw_score = (
        F.coalesce(F.col("rule_severity"), F.lit(0)).cast("decimal(10,2)")
        + F.lit(Decimal(BASE_RISK_WEIGHT)) * F.coalesce(F.col("customer_base_risk_score"), F.lit(0))
        + F.lit(VELOCITY_WEIGHT) * F.coalesce(F.col("txn_count_velocity_7day"), F.lit(0)).cast("decimal(20,0)")
    )
    return scored.select(
        hash_key("rule_id", "account_id", "transaction_id").alias("alert_id"),
        "rule_id",
        "account_id",
        "transaction_id",
        F.to_date("alert_date").alias("alert_date"),
        F.least(F.lit(MAX_RISK_SCORE).cast("decimal(10,2)"), raw_score).cast("decimal(5,2)").alias("risk_score"),
    )


def label_dispositions(candidates: DataFrame, seed: int = DISPOSITION_SEED) -> DataFrame:
    """Deterministic weighted disposition per alert ID: 5% SAR, 7% true positive, rest false positive."""
    u = stable_uniform(seed, "disposition", F.col("alert_id"))
    return candidates.withColumn(
        "disposition",
        F.when(u <= SAR_CUTOFF, F.lit("sar_filed"))
        .when(u <= TRUE_POSITIVE_CUTOFF, F.lit("true_positive"))
        .otherwise(F.lit("false_positive")),
    )


def assign_disposition_dates(alerts: DataFrame, seed: int = DISPOSITION_SEED) -> DataFrame:
    """Deterministic delay: 1-30 days (90%), 31-60 (7%), 61-90 (3%) after the alert date."""
    band_u = stable_uniform(seed, "delay_band", F.col("alert_id"))
    day_u = stable_uniform(seed, "delay_day", F.col("alert_id"))
    offset = None
    for cutoff, first, last in reversed(DISPOSITION_DELAY_BANDS):
        span = last - first + 1
        value = F.lit(first) + F.floor(day_u * F.lit(span)).cast("int")
        offset = value if offset is None else F.when(band_u <= F.lit(cutoff), value).otherwise(offset)
    return alerts.withColumn("disposition_date", F.date_add(F.col("alert_date"), offset.cast("int")))


def generate_dispositions(candidates: DataFrame, seed: int = DISPOSITION_SEED) -> DataFrame:
    """Alerts: candidates with a disposition and a disposition date."""
    return assign_disposition_dates(label_dispositions(candidates, seed), seed).select(
        *CANDIDATE_COLUMNS, "disposition", "disposition_date"
    )
