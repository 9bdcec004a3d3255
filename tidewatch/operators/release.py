"""Releasing transactions to analysts without the identities of customers, accounts and counterparties.

IDs become keyed pseudonyms. The secret stays in a file that the cluster reads:
it is never part of a query plan, a setting or a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SECRET_LENGTH = 32
# 128 bits keep the pseudonyms of any number of IDs apart, and a unique one per transaction is most of a release.
PSEUDONYM_LENGTH = 32


def read_secret(spark: SparkSession, path: str) -> DataFrame:
    """One row with the secret that a text file holds; fails when it has fewer than 32 characters."""
    text = spark.read.text(path, wholetext=True).agg(F.trim(F.max("value"), F.lit(" \r\n\t")).alias("_secret"))
    long_enough = F.length("_secret") >= MIN_SECRET_LENGTH
    return text.select(F.when(long_enough, F.col("_secret")).otherwise(
        F.raise_error(F.lit(f"the secret needs at least {MIN_SECRET_LENGTH} characters"))).alias("_secret"))


def pseudonym(value: Column) -> Column:
    """Half of an ID's keyed SHA-256, in two passes so that no digest can be extended; needs the column `_secret`.

    An ID has one pseudonym wherever it stands, so all joins still work. NULL stays NULL.
    """
    inner = F.sha2(F.concat(F.col("_secret"), F.lit("|"), value), 256)
    return F.left(F.sha2(F.concat(F.col("_secret"), F.lit("|"), inner), 256), F.lit(PSEUDONYM_LENGTH))


def anonymize_transactions(txns: DataFrame, ranked_accounts: DataFrame, customers: DataFrame, secret: DataFrame) -> DataFrame:
    """Silver transactions with pseudonyms for all IDs, and of the customer only the year of birth.

    An account's customer is that of its first-ranked row. `secret` is a table of one row, from `read_secret`.
    """
    births = customers.select("customer_id_resolved", F.year("dob").alias("birth_year"))
    owners = ranked_accounts.where("rn = 1").select("account_id", "customer_id_resolved").join(births, "customer_id_resolved", "left")
    return txns.join(owners, "account_id", "left").join(F.broadcast(secret)).select(
        pseudonym(F.col("transaction_id")).alias("transaction_ref"),
        pseudonym(F.col("account_id")).alias("account_ref"),
        pseudonym(F.col("customer_id_resolved")).alias("customer_ref"),
        pseudonym(F.col("counterparty_id")).alias("counterparty_ref"),
        "birth_year", "counterparty_country_standardized", "amount_usd", "channel", "direction", "transaction_timestamp",
        "is_high_risk_counterparty_country")
