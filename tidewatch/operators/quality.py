"""Data-quality checks and the two audit gates.

A check is one audit row: (check_id, pipeline_stage, check_name,
check_result, expected_value, actual_value, run_timestamp). Instead of one
query per check, each table is scanned once into a one-row aggregate; the
aggregates are joined (one row each) and unrolled into check rows. Gates only
report: nothing stops, and the caller decides what to do with a FAIL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import ACCOUNT_TYPES, AS_OF, CHANNELS, COUNTRY_LEFTOVER_PATTERNS, DIRECTIONS, SLA_DAYS
from tidewatch.sources.storage import materialize

AUDIT_COLUMNS = ["check_id", "pipeline_stage", "check_name", "check_result", "expected_value", "actual_value",
                 "run_timestamp"]

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


# ------------------------------------------------------------- primitives

def pct(n: Column, total: Column) -> Column:
    """round(100 * n / total, 2); NULL for an empty table."""
    return F.round(F.lit(Decimal("100.0")) * n / F.nullif(total, F.lit(0)), 2)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def passes_if(cond: Column, otherwise: str = FAIL) -> Column:
    return F.when(cond, PASS).otherwise(otherwise)


def band(rate: Column, pass_max: float, warn_max: float | None = None) -> Column:
    """PASS up to `pass_max`, WARN up to `warn_max` (or always WARN when None); NULL is FAIL."""
    out = F.when(rate <= F.lit(pass_max), PASS)
    if warn_max is None:
        return out.when(rate.isNotNull(), WARN).otherwise(FAIL)
    return out.when(rate <= F.lit(warn_max), WARN).otherwise(FAIL)


# Check builders: each returns (result, expected text, measured value) over metric columns.

def check_not_empty(n: Column) -> tuple:
    """The table has rows."""
    return passes_if(n > 0), "> 0", n


def check_counts_match(expected: Column, actual: Column, note: str = "") -> tuple:
    """Two row or distinct counts are equal."""
    text = F.concat(expected.cast("string"), F.lit(note)) if note else expected
    return passes_if(expected == actual), text, actual


def check_balance(total: Column, parts: Column, note: str = "", explained_gap: Column | None = None) -> tuple:
    """Kept plus excluded rows equal the input; WARN when the gap is exactly an explained one."""
    result = F.when(total == parts, F.lit(PASS))
    if explained_gap is not None:
        result = result.when(total - parts == explained_gap, F.lit(WARN))
    text = F.concat(total.cast("string"), F.lit(note)) if note else total
    return result.otherwise(F.lit(FAIL)), text, parts


def check_orphans(n: Column, otherwise: str = FAIL, note: str = "0") -> tuple:
    """No child row lacks its parent."""
    return passes_if(n == 0, otherwise), note, n


def check_unique(total: Column, distinct: Column) -> tuple:
    """Total rows equal distinct keys."""
    return passes_if(total == distinct), total, distinct


def check_repeats(n: Column, note: str = "0") -> tuple:
    """No key value occurs twice."""
    return passes_if(n == 0), note, n


def check_rate(rate: Column, pass_max: float, warn_max: float | None, note: str) -> tuple:
    """A percentage banded into PASS, WARN or FAIL (NULL, from an empty table, is FAIL)."""
    return band(rate, pass_max, warn_max), note, rate


def check_domain(n: Column, allowed: tuple, otherwise: str = FAIL) -> tuple:
    """No value outside the allowed set (NULLs are not counted)."""
    note = f"0 outside {', '.join(allowed)}" + (" (WARN otherwise)" if otherwise == WARN else "")
    return passes_if(n == 0, otherwise), note, n


def check_violations(n: Column, note: str = "0") -> tuple:
    """No row breaks a null, range, pattern or consistency rule."""
    return passes_if(n == 0), note, n


def check_fires(n: Column) -> tuple:
    """A flag is true somewhere."""
    return passes_if(n > 0), "> 0", n


def check_date_coverage(n: Column, expected: int, note: str) -> tuple:
    """The calendar covers the anchor date or every disposition date."""
    return passes_if(n == expected), note, n


def record_metric(value: Column, note: str) -> tuple:
    """An informational value; always PASS."""
    return F.lit(PASS), note, value


def leftover_country(c: Column) -> Column:
    """A country value still carrying an unconsolidated US or UK spelling."""
    hit = reduce(lambda a, b: a | b, [F.lower(c).contains(p) for p in COUNTRY_LEFTOVER_PATTERNS])
    return hit & ~c.isin("US", "UK")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """One-row count of key values that occur more than once (map-side combined per key)."""
    return df.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))


def rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def one_row(*aggs: DataFrame) -> DataFrame:
    """Join one-row aggregates side by side (each input has exactly one row)."""
    return reduce(lambda a, b: a.crossJoin(b), aggs)


def unroll(metrics: DataFrame, stage: str, checks: list[tuple], run_ts: Column) -> DataFrame:
    """Turn (id, name, result, expected, actual) column specs over the metrics row of each run into audit rows."""
    structs = [
        F.struct(
            F.lit(cid).alias("check_id"), F.lit(stage).alias("pipeline_stage"), F.lit(name).alias("check_name"),
            result.alias("check_result"),
            (expected if isinstance(expected, Column) else F.lit(expected)).cast("string").alias("expected_value"),
            actual.cast("double").alias("actual_value"),
        )
        for cid, name, result, expected, actual in checks
    ]
    return metrics.select(run_ts.alias("run_timestamp"), F.inline(F.array(*structs))).select(*AUDIT_COLUMNS)


def c(name: str) -> Column:
    return F.col(name)


# ----------------------------------------------------------------- gate 1

def _reference_metrics(raw_customer: DataFrame, raw_account: DataFrame, raw_watchlist: DataFrame, raw_rule: DataFrame,
                       customers: DataFrame, entity_map: DataFrame, accounts: DataFrame, watchlist: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """One row of counts over all feeds but the transactions."""
    return one_row(
        rows(raw_customer, "raw_customer_n"), rows(raw_account, "raw_account_n"),
        rows(raw_watchlist, "raw_watchlist_n"), rows(raw_rule, "raw_rule_n"),
        customers.agg(
            F.count(F.lit(1)).alias("cust_n"),
            count_where(c("is_dob_unparseable")).alias("cust_dob_bad"),
            count_where(c("is_pep_flag_unparseable")).alias("cust_pep_bad"),
            count_where(c("is_business_type_missing")).alias("cust_occ_missing"),
            count_where(~c("is_id_format_valid")).alias("cust_id_bad"),
            count_where(leftover_country(c("country_standardized"))).alias("cust_leftover"),
        ),
        entity_map.agg(F.count(F.lit(1)).alias("map_n"), F.countDistinct("customer_id_resolved").alias("map_resolved_n")),
        accounts.agg(
            F.count(F.lit(1)).alias("acct_n"),
            count_where(c("is_open_date_unparseable")).alias("acct_open_bad"),
            count_where(~c("account_type").isin(*ACCOUNT_TYPES)).alias("acct_type_bad"),
        ),
        repeated_keys(accounts, "account_id").select(c("n").alias("acct_dup_ids")),
        raw_account.join(raw_customer.select("customer_id").distinct(), "customer_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("acct_orphan_n")),
        watchlist.agg(F.count(F.lit(1)).alias("wl_n"),
                      count_where(leftover_country(c("country_standardized"))).alias("wl_leftover")),
        rows(countries, "hrc_n"),
    )


def _row_counts() -> list[Column]:
    """Counts over silver transactions that add up from one part of the rows to the next."""
    return [
        F.count(F.lit(1)).alias("txn_n"),
        count_where(c("is_amount_unparseable")).alias("txn_amt_bad"),
        count_where(c("amount_usd").isNull() & ~c("is_amount_unparseable")).alias("txn_amt_null_unflagged"),
        count_where(c("is_txn_timestamp_unparseable")).alias("txn_ts_bad"),
        count_where(~c("channel").isin(*CHANNELS)).alias("txn_channel_bad"),
        count_where(~c("direction").isin(*DIRECTIONS)).alias("txn_direction_bad"),
        count_where(leftover_country(c("counterparty_country_standardized"))).alias("txn_leftover"),
        count_where(c("amount_usd") < 0).alias("txn_negative"),
        count_where(c("is_high_risk_counterparty_country")).alias("txn_high_risk"),
    ]


def gate_bronze_to_silver(raw_customer: DataFrame, raw_account: DataFrame, raw_transactions: DataFrame,
                          raw_watchlist: DataFrame, raw_rule: DataFrame, customers: DataFrame,
                          entity_map: DataFrame, accounts: DataFrame, watchlist: DataFrame,
                          countries: DataFrame, transactions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The 40 bronze-to-silver checks A1-A40."""
    t = transactions
    m = one_row(
        _reference_metrics(raw_customer, raw_account, raw_watchlist, raw_rule, customers, entity_map, accounts, watchlist,
                           countries),
        rows(raw_transactions, "raw_txn_n"),
        t.agg(
            *_row_counts(),
            count_where(c("rolling_7day_txn_sum").isNull()).alias("txn_sum_null"),
            count_where(c("txn_count_velocity_7day").isNull()).alias("txn_count_null"),
            count_where(c("days_since_last_txn").isNull()).alias("txn_gap_null"),
            F.countDistinct("account_id").alias("txn_accounts"),
        ),
        repeated_keys(t, "transaction_id").select(c("n").alias("txn_dup_ids")),
        t.join(accounts.select("account_id").distinct(), "account_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("txn_orphan_n")),
    )
    return unroll(m, "bronze_to_silver", _bronze_to_silver_checks(), F.lit(run_ts).cast("timestamp_ntz"))


def gate_history(raw_customer: DataFrame, raw_account: DataFrame, raw_watchlist: DataFrame, raw_rule: DataFrame,
                 customers: DataFrame, entity_map: DataFrame, accounts: DataFrame, watchlist: DataFrame, countries: DataFrame,
                 typed: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """The checks A1-A40 as runs on several dates give them, from one pass over the raw transactions.

    `typed` has typed transactions with the high-risk flag and load_date; a run
    sees those loaded up to its date, and the other feeds whole. Every row
    counts from the first run that sees it, so the counts of a run are running
    totals. A key that repeats counts from the run that sees its second row. A
    first transaction has no gap to the one before, nor has one without a time.
    """
    spark = typed.sparkSession
    days = spark.createDataFrame([(d,) for d in sorted(run_dates)], "run_date date")
    seen_by = reduce(lambda later, d: F.when(c("load_date") <= F.lit(d), F.lit(d)).otherwise(later),
                     sorted(run_dates, reverse=True), F.lit(None).cast("date"))
    # stored, as five counts read them and parsing feed text takes most of the time
    t = materialize(typed.where(c("load_date") <= F.lit(max(run_dates))).withColumn("run_date", seen_by), "gate_history_rows")
    timed = F.when(c("transaction_timestamp").isNotNull(), c("run_date"))
    per_account = t.groupBy("account_id").agg(F.min("run_date").alias("_seen"), F.min(timed).alias("_timed"))
    in_order = Window.partitionBy("transaction_id").orderBy("run_date")
    repeats = t.groupBy("transaction_id", "run_date").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_so_far", F.sum("_n").over(in_order)).where((c("_so_far") > 1) & (c("_so_far") - c("_n") < 2))
    known = accounts.select("account_id").distinct()
    parts = [
        t.groupBy("run_date").agg(*_row_counts(), count_where(c("transaction_timestamp").isNull()).alias("_untimed")),
        per_account.groupBy(c("_seen").alias("run_date")).agg(F.count("account_id").alias("txn_accounts")),
        per_account.where("_timed IS NOT NULL").groupBy(c("_timed").alias("run_date")).agg(F.count(F.lit(1)).alias("_firsts")),
        repeats.groupBy("run_date").agg(F.count(F.lit(1)).alias("txn_dup_ids")),
        t.join(known, "account_id", "left_anti").groupBy("run_date").agg(F.count(F.lit(1)).alias("txn_orphan_n")),
    ]
    new = reduce(lambda left, right: left.join(right, "run_date", "left"), parts, days)
    until_now = Window.orderBy("run_date")  # one row per run
    totals = new.select("run_date", *(F.sum(F.coalesce(x, F.lit(0))).over(until_now).alias(x) for x in new.columns[1:]))
    metrics = totals.withColumns({
        "raw_txn_n": c("txn_n"), "txn_gap_null": c("_untimed") + c("_firsts"), "txn_sum_null": F.lit(0), "txn_count_null": F.lit(0)})
    fixed = _reference_metrics(raw_customer, raw_account, raw_watchlist, raw_rule, customers, entity_map, accounts, watchlist,
                               countries)
    return unroll(metrics.crossJoin(fixed), "bronze_to_silver", _bronze_to_silver_checks(), c("run_date").cast("timestamp_ntz"))


def result_trends(log: DataFrame) -> DataFrame:
    """Each logged check result beside the one of the run before, and how many runs it has lasted."""
    runs = Window.partitionBy("check_name").orderBy("run_date")
    rank = F.array_position(F.array(F.lit(PASS), F.lit(WARN), F.lit(FAIL)), c("check_result"))
    results = log.select(F.to_date("run_timestamp").alias("run_date"), "check_name", "check_result", "actual_value", rank.alias("_rank"))
    before = F.lag("_rank").over(runs)
    compared = results.select(
        "*", F.lag("check_result").over(runs).alias("previous_result"),
        F.when(c("_rank") > before, "worse").when(c("_rank") < before, "better").when(before.isNotNull(), "same").alias("trend"))
    state = F.count_if(F.coalesce(c("trend") != "same", F.lit(False))).over(runs)
    lasting = Window.partitionBy("check_name", "_state").orderBy("run_date")
    return compared.withColumn("_state", state).select(
        "run_date", "check_name", "check_result", "actual_value", "previous_result", "trend",
        F.row_number().over(lasting).alias("runs_in_state"))


def _bronze_to_silver_checks() -> list[tuple]:
    """(id, name, result, expected, actual) of each check over its metrics."""
    hr_pct = pct(c("txn_high_risk"), c("txn_n"))
    parse_note = "<= 1% PASS, <= 5% WARN"
    leftover_note = "0 unconsolidated US/UK spellings"
    return [
        ("A1", "bronze_raw_customer_not_empty", *check_not_empty(c("raw_customer_n"))),
        ("A2", "bronze_raw_account_not_empty", *check_not_empty(c("raw_account_n"))),
        ("A3", "bronze_raw_transactions_not_empty", *check_not_empty(c("raw_txn_n"))),
        ("A4", "bronze_raw_watchlist_not_empty", *check_not_empty(c("raw_watchlist_n"))),
        ("A5", "bronze_raw_rule_not_empty", *check_not_empty(c("raw_rule_n"))),
        ("A6", "silver_customer_not_empty", *check_not_empty(c("cust_n"))),
        ("A7", "silver_account_not_empty", *check_not_empty(c("acct_n"))),
        ("A8", "silver_transactions_not_empty", *check_not_empty(c("txn_n"))),
        ("A9", "silver_watchlist_not_empty", *check_not_empty(c("wl_n"))),
        ("A10", "silver_customer_entity_map_not_empty", *check_not_empty(c("map_n"))),
        ("A11", "silver_tmp_high_risk_countries_not_empty", *check_not_empty(c("hrc_n"))),
        ("A12", "transaction_row_count_match", *check_counts_match(c("raw_txn_n"), c("txn_n"))),
        ("A13", "watchlist_row_count_match", *check_counts_match(c("raw_watchlist_n"), c("wl_n"))),
        ("A14", "customer_entity_map_row_count_match", *check_counts_match(c("raw_customer_n"), c("map_n"))),
        ("A15", "customer_dedup_delta",
         passes_if((c("raw_customer_n") - c("cust_n") >= 0) & (c("cust_n") == c("map_resolved_n"))),
         ">= 0 and silver customers equal distinct resolved IDs", c("raw_customer_n") - c("cust_n")),
        ("A16", "account_row_count_reconciliation",
         *check_balance(c("raw_account_n"), c("acct_n") + c("acct_orphan_n"), " (silver accounts plus orphan accounts)")),
        ("A17", "accounts_orphaned_customers", *check_orphans(c("acct_orphan_n"))),
        ("A18", "transactions_orphaned_accounts", *check_orphans(c("txn_orphan_n"))),
        ("A19", "duplicate_transaction_ids", *check_repeats(c("txn_dup_ids"))),
        ("A20", "duplicate_account_ids", *check_repeats(c("acct_dup_ids"))),
        ("A21", "transactions_amount_unparseable_pct", *check_rate(pct(c("txn_amt_bad"), c("txn_n")), 1, 5, parse_note)),
        ("A22", "transactions_amount_null_after_cast",
         *check_violations(c("txn_amt_null_unflagged"), "0 NULL amounts without the unparseable flag")),
        ("A23", "transactions_timestamp_unparseable_pct", *check_rate(pct(c("txn_ts_bad"), c("txn_n")), 1, 5, parse_note)),
        ("A24", "customer_dob_unparseable_pct", *check_rate(pct(c("cust_dob_bad"), c("cust_n")), 1, 5, parse_note)),
        ("A25", "customer_pep_flag_unparseable_pct", *check_rate(pct(c("cust_pep_bad"), c("cust_n")), 1, 5, parse_note)),
        ("A26", "account_open_date_unparseable_pct", *check_rate(pct(c("acct_open_bad"), c("acct_n")), 1, 5, parse_note)),
        ("A27", "customer_missing_business_type_pct",
         *check_rate(pct(c("cust_occ_missing"), c("cust_n")), 10, None, "<= 10% PASS, otherwise WARN")),
        ("A28", "customer_ssn_id_format_invalid_pct",
         *check_rate(pct(c("cust_id_bad"), c("cust_n")), 1, 10, "<= 1% PASS, <= 10% WARN")),
        ("A29", "channel_unexpected_values", *check_domain(c("txn_channel_bad"), CHANNELS)),
        ("A30", "direction_unexpected_values", *check_domain(c("txn_direction_bad"), DIRECTIONS)),
        ("A31", "account_type_unexpected_values", *check_domain(c("acct_type_bad"), ACCOUNT_TYPES, WARN)),
        ("A32", "counterparty_country_standardization_leftover_variants",
         *check_violations(c("txn_leftover"), leftover_note)),
        ("A33", "customer_country_standardization_leftover_variants", *check_violations(c("cust_leftover"), leftover_note)),
        ("A34", "watchlist_country_standardization_leftover_variants", *check_violations(c("wl_leftover"), leftover_note)),
        ("A35", "transactions_negative_amounts", *check_violations(c("txn_negative"))),
        ("A36", "rolling_7day_txn_sum_unexpected_nulls", *check_violations(c("txn_sum_null"))),
        ("A37", "txn_count_velocity_7day_unexpected_nulls", *check_violations(c("txn_count_null"))),
        ("A38", "days_since_last_txn_null_count_matches_distinct_accounts",
         *check_counts_match(c("txn_accounts"), c("txn_gap_null"), " (one first transaction per account)")),
        ("A39", "high_risk_counterparty_country_flag_fires", *check_fires(c("txn_high_risk"))),
        ("A40", "high_risk_counterparty_country_flag_not_universally_true",
         F.when((hr_pct > 0) & (hr_pct < 95), F.lit(PASS)).when(hr_pct.isNull() | (hr_pct == 0), F.lit(FAIL))
         .otherwise(F.lit(WARN)),
         "strictly between 0% and 95%", hr_pct),
    ]


# ----------------------------------------------------------------- gate 2

def gate_silver_to_gold(tables: dict[str, DataFrame], run_ts: dt.datetime, as_of: dt.date = AS_OF,
                        sla_days: int = SLA_DAYS) -> DataFrame:
    """The 47 silver-to-gold checks B1-B47 over the named silver, gold and audit tables."""
    T = tables
    alerts = T["alerts"]
    cal = T["dim_date"]
    geo = T["dim_geography"]
    m = one_row(
        rows(T["transactions"], "txn_n"), rows(T["accounts"], "acct_n"), rows(T["customers"], "cust_n"),
        rows(T["watchlist"], "wl_n"), rows(T["raw_rule"], "raw_rule_n"),
        cal.agg(F.count(F.lit(1)).alias("cal_n"), count_where(c("full_date") == F.lit(as_of)).alias("cal_asof_n"),
                F.max("full_date").alias("cal_max")),
        geo.agg(F.count(F.lit(1)).alias("geo_n"),
                count_where(c("region").isNull() | (c("region") == "Unmapped")).alias("geo_unmapped")),
        rows(T["dim_rule"], "rule_n"), rows(T["dim_watchlist"], "dwl_n"),
        T["dim_customer"].agg(F.count(F.lit(1)).alias("dcust_n"), count_where(c("is_current")).alias("dcust_current")),
        repeated_keys(T["dim_customer"].where(c("is_current")), "customer_id").select(c("n").alias("dcust_dup_current")),
        T["dim_account"].agg(F.count(F.lit(1)).alias("dacct_n"), F.countDistinct("account_id").alias("dacct_ids")),
        T["fact_transactions"].agg(
            F.count(F.lit(1)).alias("ft_n"), F.countDistinct("transaction_key").alias("ft_keys"),
            count_where(c("structuring_flag")).alias("ft_struct"), count_where(c("rapid_movement_flag")).alias("ft_rapid"),
        ),
        T["fact_alerts"].agg(
            F.count(F.lit(1)).alias("fa_n"), F.countDistinct("alert_key").alias("fa_keys"),
            count_where((c("time_to_disposition_days") < 0) | (c("time_to_disposition_days") > 90)).alias("fa_days_bad"),
            count_where(c("is_sla_overdue_flag") != (c("time_to_disposition_days") > sla_days)).alias("fa_sla_bad"),
        ),
        rows(T["fact_customer_risk_snapshot"], "snap_n"), rows(T["alert_candidates"], "cand_n"),
        rows(T["structuring_hits"], "h_struct"), rows(T["rapid_movement_hits"], "h_rapid"),
        rows(T["high_risk_country_hits"], "h_hrc"), rows(T["ctr_hits"], "h_ctr"),
        alerts.agg(
            F.count(F.lit(1)).alias("alert_n"),
            count_where(c("disposition") == "false_positive").alias("alert_fp"),
            count_where(c("disposition") == "sar_filed").alias("alert_sar"),
            count_where((c("risk_score") < 0) | (c("risk_score") > 100)).alias("alert_score_bad"),
            count_where(c("disposition_date") < c("alert_date")).alias("alert_date_bad"),
        ),
        alerts.join(F.broadcast(cal.agg(F.max("full_date").alias("_cal_max"))), how="cross")
        .agg(count_where(c("disposition_date") > c("_cal_max")).alias("alert_beyond_cal")),
        T["transactions"].agg(F.countDistinct("counterparty_country_standardized").alias("txn_countries")),
        T["accounts"].agg(F.countDistinct("account_id").alias("acct_ids")),
        T["watchlist"].join(geo.select(F.col("country").alias("country_standardized")), "country_standardized",
                            "left_anti").agg(F.count(F.lit(1)).alias("wl_missing_geo")),
        rows(T["excluded_watchlist_entities"], "x_wl"), rows(T["excluded_duplicate_accounts"], "x_dup"),
        T["excluded_orphan_transactions"].agg(F.count(F.lit(1)).alias("x_txn"),
                                              F.round(F.sum("amount_usd"), 2).alias("x_txn_value")),
        alerts.join(T["dim_account"].select("account_id").distinct(), "account_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("alert_orphan_n")),
    )
    fp_pct, sar_pct = pct(c("alert_fp"), c("alert_n")), pct(c("alert_sar"), c("alert_n"))
    hit_sum = c("h_struct") + c("h_rapid") + c("h_hrc") + c("h_ctr")
    checks = [
        ("B1", "silver_transactions_source_not_empty", *check_not_empty(c("txn_n"))),
        ("B2", "silver_account_source_not_empty", *check_not_empty(c("acct_n"))),
        ("B3", "silver_customer_source_not_empty", *check_not_empty(c("cust_n"))),
        ("B4", "silver_watchlist_source_not_empty", *check_not_empty(c("wl_n"))),
        ("B5", "gold_dim_date_not_empty", *check_not_empty(c("cal_n"))),
        ("B6", "gold_dim_geography_not_empty", *check_not_empty(c("geo_n"))),
        ("B7", "gold_dim_rule_not_empty", *check_not_empty(c("rule_n"))),
        ("B8", "gold_dim_watchlist_not_empty", *check_not_empty(c("dwl_n"))),
        ("B9", "gold_dim_customer_not_empty", *check_not_empty(c("dcust_n"))),
        ("B10", "gold_dim_account_not_empty", *check_not_empty(c("dacct_n"))),
        ("B11", "gold_fact_transactions_not_empty", *check_not_empty(c("ft_n"))),
        ("B12", "gold_fact_alerts_not_empty", *check_not_empty(c("fa_n"))),
        ("B13", "gold_fact_customer_risk_snapshot_not_empty", *check_not_empty(c("snap_n"))),
        ("B14", "gold_alert_candidates_not_empty", *check_not_empty(c("cand_n"))),
        ("B15", "gold_alerts_not_empty", *check_not_empty(c("alert_n"))),
        ("B16", "gold_tmp_structuring_hits_not_empty", *check_not_empty(c("h_struct"))),
        ("B17", "gold_tmp_rapid_movement_hits_not_empty", *check_not_empty(c("h_rapid"))),
        ("B18", "gold_tmp_high_risk_country_hits_not_empty", *check_not_empty(c("h_hrc"))),
        ("B19", "gold_tmp_ctr_hits_not_empty", *check_not_empty(c("h_ctr"))),
        ("B20", "dim_date_covers_as_of_date", *check_date_coverage(c("cal_asof_n"), 1, "1")),
        ("B21", "dim_date_covers_disposition_tail",
         *check_date_coverage(c("alert_beyond_cal"), 0, "0 disposition dates after the calendar's last day")),
        ("B22", "dim_rule_row_count_match", *check_counts_match(c("raw_rule_n"), c("rule_n"))),
        ("B23", "dim_geography_row_count_match",
         *check_counts_match(c("txn_countries"), c("geo_n"), " distinct counterparty countries")),
        ("B24", "dim_geography_region_populated", *check_violations(c("geo_unmapped"), "0 rows with NULL or Unmapped region")),
        ("B25", "dim_watchlist_row_count_match", *check_counts_match(c("wl_n"), c("dwl_n"), " silver watchlist rows")),
        ("B26", "watchlist_entities_missing_geography",
         *check_orphans(c("wl_missing_geo"), WARN, "0 listed entities without a geography row (WARN otherwise)")),
        ("B27", "watchlist_audit_trail_complete",
         *check_counts_match(c("wl_missing_geo"), c("x_wl"), " entities without geography")),
        ("B28", "dim_customer_current_row_count_match",
         *check_counts_match(c("cust_n"), c("dcust_current"), " silver customers")),
        ("B29", "dim_customer_duplicate_current_flag",
         *check_repeats(c("dcust_dup_current"), "0 customers with two current rows")),
        ("B30", "dim_account_row_count_match",
         *check_counts_match(c("acct_ids"), c("dacct_n"), " distinct silver account IDs")),
        ("B31", "duplicate_account_audit_trail_complete",
         *check_balance(c("acct_n") - c("acct_ids"), c("x_dup"), " repeated account rows")),
        ("B32", "dim_account_unique_account_id", *check_unique(c("dacct_n"), c("dacct_ids"))),
        ("B33", "fact_transactions_row_count_reconciliation",
         *check_balance(c("txn_n"), c("ft_n") + c("x_txn"), " silver transactions = fact rows + orphan log rows")),
        ("B34", "excluded_orphan_transactions_value", *record_metric(c("x_txn_value"), "informational: total orphan amount")),
        ("B35", "fact_transactions_unique_transaction_key", *check_unique(c("ft_n"), c("ft_keys"))),
        ("B36", "alert_candidates_hit_union_match", *check_balance(hit_sum, c("cand_n"), " rule hits")),
        ("B37", "alerts_row_count_match", *check_counts_match(c("cand_n"), c("alert_n"), " candidates")),
        ("B38", "fact_alerts_row_count_reconciliation",
         *check_balance(c("alert_n"), c("fa_n"), " alerts (WARN when the gap is the orphan-account alerts)",
                        explained_gap=c("alert_orphan_n"))),
        ("B39", "fact_alerts_unique_alert_key", *check_unique(c("fa_n"), c("fa_keys"))),
        ("B40", "disposition_mix_false_positive_pct", passes_if(fp_pct.between(88, 95), WARN), "88-95%", fp_pct),
        ("B41", "disposition_mix_sar_filed_pct", passes_if(sar_pct.between(5, 10), WARN), "5-10%", sar_pct),
        ("B42", "risk_score_out_of_bounds", *check_violations(c("alert_score_bad"))),
        ("B43", "disposition_date_before_alert_date", *check_violations(c("alert_date_bad"))),
        ("B44", "time_to_disposition_days_out_of_bounds", *check_violations(c("fa_days_bad"), "0 outside 0-90 days")),
        ("B45", "sla_overdue_flag_consistency",
         *check_violations(c("fa_sla_bad"), f"0 flags disagreeing with days > {sla_days}")),
        ("B46", "fact_transactions_structuring_flag_fires", *check_fires(c("ft_struct"))),
        ("B47", "fact_transactions_rapid_movement_flag_fires", *check_fires(c("ft_rapid"))),
    ]
    return unroll(m, "silver_to_gold", checks, F.lit(run_ts).cast("timestamp_ntz"))


def summarize_run(results: DataFrame) -> DataFrame:
    """Per (stage, result): number of checks and, unless PASS, their names sorted and ';'-joined."""
    return results.groupBy("pipeline_stage", "check_result").agg(
        F.count(F.lit(1)).alias("check_count"),
        F.when(F.first("check_result") != "PASS",
               F.array_join(F.array_sort(F.collect_list("check_name")), ";")).alias("failing_checks"),
    )
