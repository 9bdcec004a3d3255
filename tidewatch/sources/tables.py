"""Readers for the raw feed tables as landed in Parquet (all columns text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import null_tokens

# Column order of each raw feed, as the source systems send it.
FEED_COLUMNS = {
    "raw_customer": [
        "customer_id", "full_name", "dob", "ssn_id_number", "country", "occupation_business_type",
        "pep_flag", "risk_rating", "onboarding_date", "kyc_review_date", "source_system", "load_timestamp",
    ],
    "raw_account": ["account_id", "customer_id", "account_type", "open_date", "status", "source_system", "load_timestamp"],
    "raw_transactions": [
        "transaction_id", "account_id", "counterparty_id", "counterparty_name", "counterparty_country", "amount",
        "currency", "channel", "direction", "transaction_timestamp", "source_system", "load_timestamp",
    ],
    "raw_rule": ["rule_id", "rule_name", "rule_type", "threshold_params", "effective_date"],
    "raw_watchlist": ["watchlist_id", "entity_name", "entity_type", "country", "program", "list_date"],
}
# Corrections that the ledger sends later, and rules that are not in force yet, come in the same form.
FEED_COLUMNS["raw_correction"] = FEED_COLUMNS["raw_transactions"]
FEED_COLUMNS["proposed_rule"] = FEED_COLUMNS["raw_rule"]

CASE_OUTCOME_COLUMNS = [
    "case_id", "rule_id", "transaction_id", "account_id", "opened_at", "disposition", "disposition_date",
    "investigator_id",
]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw feed in feed column order, bound by name, with null tokens as NULL."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*[null_tokens(F.col(c).cast("string")).alias(c) for c in FEED_COLUMNS[name]])


def read_case_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investigator decisions exported from case management (typed columns)."""
    return spark.read.parquet(table_path(source_dir, "case_outcomes")).select(*CASE_OUTCOME_COLUMNS)
