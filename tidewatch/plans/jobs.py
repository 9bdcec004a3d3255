"""One entry point per job: `job(spark, source_dir) -> DataFrame`.

`source_dir` holds the raw feed tables as Parquet (`raw_transactions.parquet`
and so on). Each job reads the stages it needs from the shared monitoring run
over that folder (building and writing them on first use) and returns its
result lazily.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import activity, analytics, cases, cleanse, graph, models, quality, release, restatement, rules, scoring
from tidewatch.operators.kpis import KPI_VIEWS
from tidewatch.plans import incremental
from tidewatch.plans.monitoring import monitoring_run
from tidewatch.sources import catalog
from tidewatch.sources.storage import materialize, path_exists
from tidewatch.streaming import arrivals, landing
from tidewatch.streaming.batches import reduce_feed
from tidewatch.session import checkpoint_root


def _run(spark: SparkSession, source_dir: str):
    return monitoring_run(spark, source_dir)


# ------------------------------------------------------------------ silver

def standardize_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw country spelling across the three feeds with its standard form."""
    run = _run(spark, source_dir)
    return cleanse.country_spellings(run.raw("raw_customer"), run.raw("raw_transactions"), run.raw("raw_watchlist"))


def customer_entity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ID -> resolved entity ID, one row per raw customer row."""
    return _run(spark, source_dir).customer_entity_map


def build_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One silver row per resolved customer entity."""
    return _run(spark, source_dir).customers


def build_silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of known customers with parsed open date, age and new-account flag."""
    return _run(spark, source_dir).accounts


def build_silver_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized sanctions list."""
    return _run(spark, source_dir).watchlist


def high_risk_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct standardized countries on the sanctions list."""
    return _run(spark, source_dir).high_risk_countries


def type_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transactions with unparseable flags."""
    return _run(spark, source_dir).typed_transactions


def rolling_velocity_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction: the account's trailing 7-day sum and count."""
    return _run(spark, source_dir).transactions.select(
        "transaction_id", "account_id", "transaction_timestamp", "rolling_7day_txn_sum", "txn_count_velocity_7day"
    )


def days_since_last_txn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction: calendar days since the account's previous transaction."""
    return _run(spark, source_dir).transactions.select(
        "transaction_id", "account_id", "transaction_timestamp", "days_since_last_txn"
    )


def build_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched silver transactions."""
    return _run(spark, source_dir).transactions


def flag_high_risk_counterparty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose counterparty country is on the sanctions list."""
    return _run(spark, source_dir).transactions.where(F.col("is_high_risk_counterparty_country")).select(
        "transaction_id", "account_id", "counterparty_country_standardized", "amount_usd", "transaction_timestamp"
    )


# ------------------------------------------------------------------- rules

def rule_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rule thresholds."""
    return _run(spark, source_dir).rule_params


def detect_structuring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structuring hits, one per (rule, account)."""
    return _run(spark, source_dir).structuring_hits


def detect_rapid_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rapid-movement hits, one per (rule, account)."""
    return _run(spark, source_dir).rapid_movement_hits


def detect_high_risk_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-risk counterparty country hits."""
    return _run(spark, source_dir).high_risk_country_hits


def detect_ctr_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency-transaction-report threshold hits."""
    return _run(spark, source_dir).ctr_hits


def rule_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts gained and lost under the proposed rules, with the known cases behind them."""
    run = _run(spark, source_dir)
    proposed = rules.rule_params(run.raw("proposed_rule"))
    return rules.rule_backtest(run.transactions, run.rule_params, proposed, run.case_outcomes)


def customer_base_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inherent risk score per resolved customer."""
    return _run(spark, source_dir).customer_base_risk


def rank_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver accounts ranked per account ID."""
    return _run(spark, source_dir).ranked_accounts.select(
        "account_id", "customer_id_resolved", "account_type", "open_date", "status", "is_new_account_flag", "rn"
    )


def rule_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity weight per configured rule."""
    return scoring.rule_severity(_run(spark, source_dir).raw("raw_rule"))


def score_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored alert candidates."""
    return _run(spark, source_dir).alert_candidates


def generate_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts with seeded dispositions and disposition dates."""
    run = _run(spark, source_dir)
    for stage in ("structuring_hits", "rapid_movement_hits", "high_risk_country_hits", "ctr_hits", "alert_candidates"):
        getattr(run, stage)
    return run.alerts


# -------------------------------------------------------------------- star

def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography dimension."""
    return _run(spark, source_dir).dim_geography


def dim_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule dimension."""
    return _run(spark, source_dir).dim_rule


def dim_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watchlist dimension."""
    return _run(spark, source_dir).dim_watchlist


def excluded_watchlist_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed entities without a geography row."""
    return _run(spark, source_dir).excluded_watchlist_entities


def dim_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned customer dimension."""
    return _run(spark, source_dir).dim_customer


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account dimension."""
    return _run(spark, source_dir).dim_account


def excluded_duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account rows that lost the duplicate ranking."""
    return _run(spark, source_dir).excluded_duplicate_accounts


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact."""
    return _run(spark, source_dir).fact_transactions.select(
        "transaction_key", "account_id", "country", "date_key", "amount_usd", "channel", "direction",
        "structuring_flag", "rapid_movement_flag",
    )


def excluded_orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose account is not in the account dimension."""
    return _run(spark, source_dir).excluded_orphan_transactions


def excluded_orphan_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts whose account is not in the account dimension."""
    return _run(spark, source_dir).excluded_orphan_alerts


def fact_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert fact."""
    return _run(spark, source_dir).fact_alerts.select(
        "alert_key", "account_id", "rule_id", "alert_date", "disposition_date", "country", "risk_score",
        "alert_to_sar_flag", "is_sla_overdue_flag", "time_to_disposition_days",
    )


def fact_customer_risk_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end customer risk snapshot."""
    return _run(spark, source_dir).fact_customer_risk_snapshot


# ------------------------------------------------------------------ audit

def gate_bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 40 bronze-to-silver checks of the run, also appended to the shared check log."""
    run = _run(spark, source_dir)
    run.append_to_audit_log(audit_log_dir(spark), "gate_bronze_to_silver")
    return run.gate_bronze_to_silver


def gate_silver_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 47 silver-to-gold checks of the run, also appended to the shared check log."""
    run = _run(spark, source_dir)
    run.append_to_audit_log(audit_log_dir(spark), "gate_silver_to_gold")
    return run.gate_silver_to_gold


def dq_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks per (stage, result) of one run, naming the checks that did not pass."""
    run = _run(spark, source_dir)
    return quality.summarize_run(run.gate_bronze_to_silver.unionByName(run.gate_silver_to_gold))


def audit_log_dir(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tidewatch-audit/dq_results"


# ------------------------------------------------------------------- KPIs

def alert_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly transactions -> alerts -> SARs over the whole calendar."""
    return _run(spark, source_dir).kpi("alert_funnel")


def sla_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly SLA compliance of dispositions up to the monitoring date."""
    return _run(spark, source_dir).kpi("sla_compliance")


def disposition_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts and SARs per rule name."""
    return _run(spark, source_dir).kpi("disposition_breakdown")


def rule_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule: volume, false-positive and SAR rates, mean score and days."""
    return _run(spark, source_dir).kpi("rule_performance")


def structuring_detection_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts and those showing structuring."""
    return _run(spark, source_dir).kpi("structuring_detection_hit_rate")


def geo_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per counterparty country: transactions, alerts and alerts per 100 transactions."""
    return _run(spark, source_dir).kpi("geo_risk_summary")


def geo_region_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region roll-up of the country summary."""
    return _run(spark, source_dir).kpi("geo_region_summary")


def segment_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers and alerts per rating and PEP segment."""
    return _run(spark, source_dir).kpi("segment_concentration")


def new_account_alert_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts per 100 accounts for new versus tenured accounts."""
    return _run(spark, source_dir).kpi("new_account_alert_rate")


def account_structuring_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account with transactions: any structuring flag."""
    return _run(spark, source_dir).kpi("account_structuring_flag")


def alert_pep_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each alert with its current customer's PEP flag."""
    return _run(spark, source_dir).kpi("alert_pep_flag")


def account_alert_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of accounts with an alert, new versus tenured."""
    return _run(spark, source_dir).kpi("account_alert_rate")


def disposition_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of alerts per disposition."""
    return _run(spark, source_dir).kpi("disposition_mix")


def publish_kpi_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the twelve KPI views and report each one's row count."""
    return _run(spark, source_dir).publish_views()


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every dimension, fact and exclusion log; returns (table, row_count) per table."""
    run = _run(spark, source_dir)
    names = ["dim_date", "dim_geography", "dim_rule", "dim_watchlist", "excluded_watchlist_entities", "dim_customer",
             "dim_account", "excluded_duplicate_accounts", "fact_transactions", "excluded_orphan_transactions",
             "excluded_orphan_alerts", "fact_alerts", "fact_customer_risk_snapshot"]
    return _table_counts({n: getattr(run, n) for n in names})


def nightly_monitoring_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end run: silver, gate 1, alerts, star schema, gate 2 and KPI views; resumable.

    Returns the combined check results of both gates.
    """
    run = _run(spark, source_dir)
    run.build_all(audit_log_dir(spark))
    run.publish_views()
    return run.gate_bronze_to_silver.unionByName(run.gate_silver_to_gold)


def _table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- analytics

def orphan_transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account ID missing from the account master: orphan rows, dollars and date span."""
    run = _run(spark, source_dir)
    return analytics.orphan_transaction_summary(run.transactions, run.accounts)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: rows, late rows, unparseable event times and the largest lag."""
    return analytics.late_arrival_report(_run(spark, source_dir).raw("raw_transactions"))


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys in the raw feeds, exact re-sends told apart from conflicting versions."""
    run = _run(spark, source_dir)
    return analytics.duplicate_record_report({
        "transactions": run.raw("raw_transactions"), "accounts": run.raw("raw_account"),
        "customers": run.raw("raw_customer"),
    })


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One investigator profile row per resolved customer."""
    run = _run(spark, source_dir)
    return analytics.customer_risk_profile(run.customers, run.customer_base_risk, run.accounts, run.transactions,
                                           run.alert_candidates)


def account_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inflow, outflow and counts per account."""
    return analytics.account_monthly_activity(_run(spark, source_dir).transactions)


def counterparty_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per counterparty: volume, accounts, countries, high-risk rows and name variants."""
    return analytics.counterparty_exposure(_run(spark, source_dir).transactions)


def watchlist_name_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose normalized counterparty name equals a listed entity name."""
    run = _run(spark, source_dir)
    return analytics.watchlist_name_screen(run.transactions, run.watchlist)


def watchlist_fuzzy_name_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct counterparty names within 0.85 edit-distance similarity of a listed name."""
    run = _run(spark, source_dir)
    return analytics.watchlist_fuzzy_name_screen(run.transactions, run.watchlist)


def below_threshold_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded sample of transactions just under each amount rule's threshold."""
    run = _run(spark, source_dir)
    return analytics.below_threshold_sample(run.transactions, run.rule_params)


def first_counterparty_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's first transaction with each counterparty."""
    return analytics.first_counterparty_contact(_run(spark, source_dir).transactions)


def approx_distinct_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct counterparties per account."""
    return analytics.distinct_counterparties_per_account(_run(spark, source_dir).raw("raw_transactions"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount percentiles per channel and direction."""
    return analytics.amount_quantiles(_run(spark, source_dir).transactions)


def heavy_hitter_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 100 counterparties by row count."""
    return analytics.heavy_hitter_counterparties(_run(spark, source_dir).raw("raw_transactions"))


def approx_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active accounts and counterparties per day."""
    return analytics.daily_active_accounts(_run(spark, source_dir).transactions)


def daily_cash_aggregation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer cash days at or over the reporting threshold, split deposits flagged."""
    run = _run(spark, source_dir)
    return analytics.daily_cash_aggregation(run.transactions, run.ranked_accounts)


def account_behavior_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-months whose debit total departs sharply from the account's earlier months."""
    return analytics.account_behavior_shift(analytics.account_monthly_activity(_run(spark, source_dir).transactions))


def customer_rating_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk-rating history per customer from successive feed deliveries."""
    return analytics.customer_rating_versions(_run(spark, source_dir).raw("raw_customer"))


def transaction_row_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined raw transaction rows with their failed rules; the clean rows are stored beside them."""
    run = _run(spark, source_dir)
    checked = run.store.table("quality/transaction_rows_checked", lambda: analytics.validate_transaction_rows(
        run.raw("raw_transactions"), run.accounts))
    run.store.table("quality/transactions_clean", lambda: checked.where(F.col("reasons").isNull()).drop("reasons"))
    quarantine = run.store.table("quality/transactions_quarantine", lambda: checked.where(F.col("reasons").isNotNull()))
    return quarantine.select("transaction_id", "account_id", "load_timestamp", "reasons")


# ------------------------------------------------------------------ cases

def case_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case outcomes per rule and opening month."""
    return cases.case_outcome_summary(_run(spark, source_dir).case_outcomes)


def investigator_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closures per investigator and closing month."""
    return cases.investigator_workload(_run(spark, source_dir).case_outcomes)


def rule_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert volume and SAR cases caught at candidate reporting thresholds."""
    run = _run(spark, source_dir)
    return cases.rule_threshold_sweep(spark, run.transactions, run.case_outcomes)


def alert_case_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated alerts against case-management outcomes, per rule."""
    run = _run(spark, source_dir)
    return cases.alert_case_reconciliation(run.alert_candidates, run.case_outcomes)


def case_backlog_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open investigation backlog by rule and age band."""
    return cases.case_backlog_aging(_run(spark, source_dir).case_outcomes)


# ------------------------------------------------------------------ graphs

def customer_link_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records linked by ID number or name and birth date, as clusters."""
    return graph.customer_link_components(_run(spark, source_dir).raw("raw_customer"))


def counterparty_account_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account networks through shared non-hub counterparties."""
    return graph.counterparty_account_network(_run(spark, source_dir).raw("raw_transactions"))


def risk_propagation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """SAR risk spread to accounts sharing counterparties."""
    run = _run(spark, source_dir)
    sar = cases.clean_cases(run.case_outcomes).where(F.col("disposition") == "sar_filed").select("account_id")
    return graph.risk_propagation_scores(run.raw("raw_transactions"), sar)


# ------------------------------------------------------------------ models

def alert_sar_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """SAR probability per case from a model trained on closed, non-holdout cases."""
    run = _run(spark, source_dir)
    feats = run.store.table("models/case_features", lambda: models.case_features(
        run.case_outcomes, run.transactions, run.ranked_accounts, run.customer_base_risk))
    return models.sar_propensity(feats)


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unlabelled anomaly score per transaction against its account and peers."""
    return models.transaction_anomaly_scores(_run(spark, source_dir).transactions)


def account_peer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peer group per account from clustering monthly behaviour."""
    return models.account_peer_groups(analytics.account_monthly_activity(_run(spark, source_dir).transactions))


# --------------------------------------------------------------- streaming

def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.arrivals(_run(spark, source_dir).raw("raw_transactions"))


def _stream_root(spark: SparkSession, run, job: str) -> str:
    """Where a streaming job keeps its progress; rules, accounts and lists stay those of the run."""
    return f"{checkpoint_root(spark)}/tidewatch-streams/{run.store.root.rsplit('/', 1)[-1]}/{job}"


def streaming_ctr_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Threshold alerts raised as batches land, each (rule, transaction) once."""
    run = _run(spark, source_dir)
    found = reduce_feed(spark, source_dir, _stream_root(spark, run, "threshold_alerts"), {
        "hits": lambda batch: arrivals.first_threshold_hits(arrivals.arrivals(batch), run.rule_params)})
    return arrivals.threshold_alerts(found["hits"])


def streaming_high_risk_country_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-risk counterparty alerts raised as batches land."""
    run = _run(spark, source_dir)
    found = reduce_feed(spark, source_dir, _stream_root(spark, run, "high_risk_country_alerts"), {
        "hits": lambda batch: arrivals.first_high_risk_hits(arrivals.arrivals(batch), run.rule_params, run.high_risk_countries)})
    return arrivals.high_risk_country_alerts(found["hits"])


def streaming_transaction_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated transactions, later corrections replacing earlier versions."""
    run = _run(spark, source_dir)
    found = reduce_feed(spark, source_dir, _stream_root(spark, run, "latest_versions"), {"versions": arrivals.last_versions})
    return arrivals.latest_versions(found["versions"])


def streaming_hourly_channel_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly counts and amounts per channel under a 2-day watermark."""
    return arrivals.hourly_channel_volume(_arrivals(spark, source_dir))


def streaming_rolling_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each on-time row's 7-day count and sum over rows that had arrived by its batch."""
    return arrivals.streaming_rolling_velocity(_arrivals(spark, source_dir))


def streaming_structuring_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structuring clusters detected as batches land."""
    return arrivals.streaming_structuring_alerts(_arrivals(spark, source_dir), _run(spark, source_dir).rule_params)


def streaming_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's bursts of activity, kept current as batches arrive, late rows included."""
    root = _stream_root(spark, _run(spark, source_dir), "activity_sessions")
    found = reduce_feed(spark, source_dir, root, {"spans": activity.activity_spans})
    return activity.activity_sessions(found["spans"])


def rolling_30day_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many accounts and counterparties were active in the 30 days up to each date, from stored daily summaries.

    New files add to the summaries of their own days; the feed is not read again.
    """
    run = _run(spark, source_dir)
    return activity.rolling_active_parties(run.store.table("summaries/active_days", lambda: activity.merge_days(
        reduce_feed(spark, source_dir, _stream_root(spark, run, "active_days"), {"days": activity.day_summaries})["days"])))


def streaming_feed_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arriving batch: rows and data defects."""
    run = _run(spark, source_dir)
    found = reduce_feed(spark, source_dir, _stream_root(spark, run, "feed_quality"), {
        "defects": lambda batch: arrivals.defect_counts(arrivals.arrivals(batch), run.accounts),
        "first_dates": lambda batch: arrivals.first_load_dates(arrivals.arrivals(batch))})
    return arrivals.feed_quality_counts(found["defects"], found["first_dates"])


# ---------------------------------------------------------------- landing

def _landing_root(spark: SparkSession, source_dir: str, feed: str) -> str:
    key = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tidewatch-landing/{key}/{feed}"


def _land(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    root = _landing_root(spark, source_dir, feed)
    return landing.land_feed(spark, source_dir, feed, f"{root}/bronze", f"{root}/quarantine", f"{root}/checkpoint")


def land_transactions_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze transactions: every arriving file loaded once, null tokens as NULL."""
    return _land(spark, source_dir, "raw_transactions")


def land_customer_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customers: every arriving file loaded once, null tokens as NULL."""
    return _land(spark, source_dir, "raw_customer")


def land_account_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze accounts: every arriving file loaded once, null tokens as NULL."""
    return _land(spark, source_dir, "raw_account")


def land_watchlist_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze watchlist: every arriving file loaded once, null tokens as NULL."""
    return _land(spark, source_dir, "raw_watchlist")


def land_rule_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rules: every arriving file loaded once, null tokens as NULL, JSON kept as text."""
    return _land(spark, source_dir, "raw_rule")


def incremental_silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions refreshed load batch by load batch (monthly), equal to a full rebuild."""
    run = _run(spark, source_dir)
    return incremental.refresh(run.store, run.raw("raw_transactions"), run.high_risk_countries)


def account_alert_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts alerted by two or more distinct rules, for triage."""
    return analytics.account_alert_overlap(_run(spark, source_dir).alert_candidates)


# ------------------------------------------------------- kept across sessions

def gate_result_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of the bronze-to-silver checks at each of the last 18 month ends, read from one growing log."""
    run = _run(spark, source_dir)
    ends = [run.as_of.replace(day=1) - dt.timedelta(days=1)]
    while len(ends) < 17:
        ends.append(ends[-1].replace(day=1) - dt.timedelta(days=1))
    log = f"{run.store.root}/audit/monthly_gate_log"
    done = set()
    if path_exists(spark, log):
        done = {r[0] for r in spark.read.parquet(log).select(F.to_date("run_timestamp")).distinct().collect()}
    missing = sorted({run.as_of, *ends} - done)
    if missing:
        typed = cleanse.flag_high_risk(
            cleanse.type_transactions(run.raw("raw_transactions"), keep=["load_timestamp"]), run.high_risk_countries)
        quality.gate_history(
            run.raw("raw_customer"), run.raw("raw_account"), run.raw("raw_watchlist"), run.raw("raw_rule"), run.customers,
            run.customer_entity_map, run.accounts, run.watchlist, run.high_risk_countries,
            typed.withColumn("load_date", F.to_date(analytics.parse_load_timestamp(F.col("load_timestamp")))), missing,
        ).write.mode("append").parquet(log)
    return quality.result_trends(spark.read.parquet(log))


def kpi_view_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the twelve KPI views and list what a new session finds at their location."""
    run = _run(spark, source_dir)
    location = f"{checkpoint_root(spark)}/tidewatch-views/{run.store.root.rsplit('/', 1)[-1]}"
    catalog.publish_views(spark, location, {f"vw_{name}": run.kpi(name) for name in KPI_VIEWS})
    return spark.createDataFrame(catalog.describe_views(spark.newSession(), location),
                                 "view_name string, column_name string, position int, data_type string, row_count long")


def alert_reopen_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed alerts whose transaction amount was corrected after the decision."""
    run = _run(spark, source_dir)
    return cases.alert_reopen_tracking(run.case_outcomes, run.raw("raw_transactions"), run.raw("raw_correction"))


def sar_filing_package(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts that a suspicious activity report needs, per subject."""
    run = _run(spark, source_dir)
    return cases.sar_filing_package(run.case_outcomes, run.raw("raw_transactions"), run.raw("raw_correction"),
                                    run.ranked_accounts, run.customers)


def restate_corrected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions restated after the ledger's corrections, written as a table of their own."""
    run = _run(spark, source_dir)
    return materialize(restatement.restate_transactions(
        run.raw("raw_transactions"), run.raw("raw_correction"), run.high_risk_countries), "restated_transactions")


def anonymized_transaction_release(spark: SparkSession, source_dir: str, secret_path: str) -> DataFrame:
    """The transaction history without identities, written for analysts; IDs are keyed with the secret in a text file."""
    run = _run(spark, source_dir)
    return materialize(release.anonymize_transactions(
        run.transactions, run.ranked_accounts, run.customers, release.read_secret(spark, secret_path)), "transaction_release")
