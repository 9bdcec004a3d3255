"""Detection rules: threshold parsing and the four detectors.

Each detector returns `(rule_id, account_id, transaction_id, alert_date, ...)`
over silver transactions and evaluates every configured rule of its type on
its own. Thresholds are data: transactions are joined with the rules, so one plan
evaluates any number of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import RULE_PARAM_KEYS
from tidewatch.operators.cases import clean_cases
from tidewatch.operators.common import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    bounded_broadcast,
    earlier_min,
    epoch_micros,
    trailing_sum,
    with_frame_turns,
)

PARAM_TYPES = {
    "min_amt": "decimal(18,2)",
    "max_amt": "decimal(18,2)",
    "window_hrs": "int",
    "min_count": "int",
    "window_days": "int",
    "min_pct_outbound": "decimal(9,4)",
}


def rule_params(raw_rule: DataFrame) -> DataFrame:
    """Typed thresholds per rule; a key its type reads but the JSON lacks fails the job."""
    cols = [F.col("rule_id"), F.col("rule_type")]
    for key, dtype in PARAM_TYPES.items():
        readers = [t for t, keys in RULE_PARAM_KEYS.items() if key in keys]
        raw = F.get_json_object("threshold_params", f"$.{key}")
        missing = F.raise_error(
            F.concat(F.lit(f"rule "), F.col("rule_id"), F.lit(f" of type "), F.col("rule_type"),
                     F.lit(f" lacks threshold '{key}'"))
        )
        value = F.when(
            F.col("rule_type").isin(*readers),
            F.when(raw.isNull(), missing.cast(dtype)).otherwise(raw.cast(dtype)),
        ).cast(dtype)
        cols.append(value.alias(key))
    return raw_rule.select(*cols)


def rules_of_type(params: DataFrame, rule_type: str) -> DataFrame:
    """The rules of one type, each a row to join transactions with; thresholds that no rule may have fail the job."""
    thresholds = {key: F.col(key) for key in PARAM_TYPES}
    for key in ("window_hrs", "window_days"):
        thresholds[key] = F.when(F.col(key) <= 0, _refused(key)).otherwise(F.col(key))
    thresholds["min_pct_outbound"] = F.when(F.col("min_pct_outbound") < 0, _refused("min_pct_outbound")).otherwise(
        F.col("min_pct_outbound"))
    rules = params.where(F.col("rule_type") == rule_type)
    return bounded_broadcast(rules.select("rule_id", *(value.alias(key) for key, value in thresholds.items())))


def _refused(key: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"threshold '{key}' out of range: "), F.col(key).cast("string"))).cast(PARAM_TYPES[key])


def detect_structuring(txns: DataFrame, params: DataFrame, direction: str = "debit") -> DataFrame:
    """Repeated debits in [min_amt, max_amt]: latest hit per (rule, account) with `cluster_count`.

    A candidate hits when the account has at least `min_count` candidates in
    [t - window_hrs, t] (edge, ties and repeats included). The latest hit
    (ties by smallest transaction ID) is chosen by a map-side combined
    aggregate, not by ranking whole account partitions.
    """
    debits = txns.where((F.col("direction") == direction) & F.col("transaction_timestamp").isNotNull()).select(
        "account_id", "transaction_id", "transaction_timestamp", "amount_usd",
        epoch_micros(F.col("transaction_timestamp")).alias("_us"))
    candidates = debits.join(rules_of_type(params, "structuring"), F.col("amount_usd").between(F.col("min_amt"), F.col("max_amt")))
    hits = (
        with_frame_turns(candidates, "_us", F.col("window_hrs") * F.lit(MICROS_PER_HOUR))
        .withColumn("cluster_count", trailing_sum(F.lit(1), "rule_id", "account_id"))
        .where(F.col("_owner") & (F.col("cluster_count") >= F.col("min_count")))
    )
    latest = hits.groupBy("rule_id", "account_id").agg(
        F.min(F.struct((-F.col("_us")).alias("k"), F.col("transaction_id").alias("t"),
                       F.col("transaction_timestamp").alias("ts"), F.col("cluster_count").alias("c"))).alias("m")
    )
    return latest.select("rule_id", "account_id", F.col("m.t").alias("transaction_id"), F.col("m.ts").alias("alert_date"),
                         F.col("m.c").cast("long").alias("cluster_count"))


def detect_rapid_movement(txns: DataFrame, params: DataFrame) -> DataFrame:
    """A credit >= min_amt followed within (t, t + window_days] by one debit >= pct of it.

    Instead of pairing every credit with every later debit of the account, each
    debit looks back over a range frame for the smallest qualifying credit in
    [t - window, t): a pair exists exactly when the debit covers pct of that
    smallest credit, which is also the pair's tie-break. The earliest hit per
    (rule, account) wins, then the smallest debit ID. Payments too small for
    any pair are left out at the start.
    """
    rows = txns.where(
        F.col("transaction_timestamp").isNotNull()
        & F.col("amount_usd").isNotNull()
        & F.col("direction").isin("credit", "debit")
    ).select("account_id", "transaction_id", "transaction_timestamp", "amount_usd", "direction",
             epoch_micros(F.col("transaction_timestamp")).alias("_us"))
    least = F.when(F.col("direction") == "credit", F.col("min_amt")).otherwise(F.col("min_pct_outbound") * F.col("min_amt"))
    payments = rows.join(rules_of_type(params, "rapid_movement"), F.col("amount_usd") >= least)
    credit = F.when(F.col("direction") == "credit", F.col("amount_usd"))
    hits = (
        with_frame_turns(payments, "_us", F.col("window_days") * F.lit(MICROS_PER_DAY))
        .where(F.col("_owner") | (F.col("direction") == "credit"))
        .withColumn("_inbound", earlier_min(credit, "rule_id", "account_id"))
        .where(F.col("_owner") & (F.col("direction") == "debit") & F.col("_inbound").isNotNull()
               & (F.col("amount_usd") >= F.col("min_pct_outbound") * F.col("_inbound")))
    )
    earliest = hits.groupBy("rule_id", "account_id").agg(
        F.min(F.struct(F.col("_us").alias("k"), F.col("transaction_id").alias("t"),
                       F.col("_inbound").alias("i"), F.col("amount_usd").alias("o"),
                       F.col("transaction_timestamp").alias("ts"))).alias("m")
    )
    return earliest.select(
        "rule_id", "account_id", F.col("m.t").alias("transaction_id"), F.col("m.ts").alias("alert_date"),
        F.col("m.i").cast("decimal(18,2)").alias("inbound_amount"), F.col("m.o").cast("decimal(18,2)").alias("outbound_amount"))


def at_or_above(txns: DataFrame, params: DataFrame, rule_type: str) -> DataFrame:
    """Each transaction beside each rule of a type whose min_amt it reaches."""
    rules = rules_of_type(params, rule_type).select("rule_id", "min_amt")
    return txns.join(rules, F.col("amount_usd") >= F.col("min_amt")).drop("min_amt")


def _amount_hits(txns: DataFrame, params: DataFrame, rule_type: str) -> DataFrame:
    return at_or_above(txns, params, rule_type).select(
        "rule_id", "account_id", "transaction_id", F.col("transaction_timestamp").alias("alert_date"))


def detect_high_risk_country(txns: DataFrame, params: DataFrame) -> DataFrame:
    """Every transaction at or above min_amt whose counterparty country is high-risk."""
    return _amount_hits(txns.where("is_high_risk_counterparty_country"), params, "high_risk_country")


def detect_ctr_threshold(txns: DataFrame, params: DataFrame) -> DataFrame:
    """Every transaction at or above the currency-transaction-report amount, any channel or direction."""
    return _amount_hits(txns, params, "ctr_threshold")


def detect_all(txns: DataFrame, params: DataFrame) -> DataFrame:
    """Distinct alerts (rule_id, account_id, transaction_id) of all four detectors."""
    hits = (detect(txns, params) for detect in (
        detect_structuring, detect_rapid_movement, detect_high_risk_country, detect_ctr_threshold))
    return reduce(DataFrame.unionByName, (h.select("rule_id", "account_id", "transaction_id") for h in hits)).distinct()


def rule_backtest(txns: DataFrame, current: DataFrame, proposed: DataFrame, cases: DataFrame) -> DataFrame:
    """Alerts that a proposed rule configuration gains and loses per rule, and the known cases behind them.

    `current` and `proposed` are thresholds as `rule_params` gives them, and
    both are evaluated together. A case belongs to every alert on its
    transaction, whichever rule raised it. Rules without alerts have zeros.
    """
    named = [params.withColumn("rule_id", F.struct(F.lit(new).alias("proposed"), "rule_id"))
             for new, params in ((False, current), (True, proposed))]
    alerts = detect_all(txns, named[0].unionByName(named[1])).groupBy(
        F.col("rule_id.rule_id").alias("rule_id"), "account_id", "transaction_id").agg(
        F.bool_or(~F.col("rule_id.proposed")).alias("_current"), F.bool_or("rule_id.proposed").alias("_proposed"))
    changed = F.when(~F.col("_current"), "gained").when(~F.col("_proposed"), "lost")
    volumes = alerts.groupBy("rule_id").agg(
        F.count_if("_current").alias("current_alerts"), F.count_if("_proposed").alias("proposed_alerts"),
        F.count_if(changed == "gained").alias("gained_alerts"), F.count_if(changed == "lost").alias("lost_alerts"))
    outcomes = clean_cases(cases).where(F.col("disposition").isin("sar_filed", "false_positive")).select(
        "transaction_id", "case_id", "disposition").distinct()
    known = alerts.select("rule_id", "transaction_id", changed.alias("_changed")).where("_changed IS NOT NULL").join(
        outcomes, "transaction_id").groupBy("rule_id").agg(*(
            F.countDistinct(F.when((F.col("_changed") == change) & (F.col("disposition") == outcome), F.col("case_id")))
            .alias(f"{change}_{name}_cases")
            for outcome, name in (("sar_filed", "sar"), ("false_positive", "false_positive")) for change in ("gained", "lost")))
    rules = current.select("rule_id").unionByName(proposed.select("rule_id")).distinct()
    return rules.join(volumes, "rule_id", "left").join(known, "rule_id", "left").na.fill(0)
