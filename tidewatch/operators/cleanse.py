"""Bronze to silver: typing, entity resolution, standardization and enrichment.

All inputs are raw feeds with null tokens already NULL. Every operator keeps
rows it cannot parse (with flags) so the data-quality gate can measure them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import AS_OF, NEW_ACCOUNT_DAYS, VELOCITY_WINDOW_DAYS
from tidewatch.functions.country import standardize_country
from tidewatch.functions.parsing import (
    flag_unparseable,
    parse_amount,
    parse_boolean,
    parse_date,
    parse_timestamp,
)
from tidewatch.operators.common import MICROS_PER_DAY, bounded_broadcast, epoch_micros, with_window_buckets

ID_NUMBER_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


# ---------------------------------------------------------------- customers

def name_key(full_name: Column) -> Column:
    """Letters-only upper-case name used to spot re-registrations (accents and digits drop out)."""
    return F.regexp_replace(F.upper(full_name), "[^A-Z]", "")


def type_customers(raw: DataFrame) -> DataFrame:
    """One typed row per raw customer row; text trimmed, dates and PEP flag parsed with flags."""
    dob = parse_date(F.col("dob"), us_layout=True)
    pep = parse_boolean(F.col("pep_flag"))
    return raw.select(
        "customer_id",
        F.trim("full_name").alias("full_name"),
        name_key(F.col("full_name")).alias("name_key"),
        dob.alias("dob"),
        flag_unparseable(F.col("dob"), dob).alias("is_dob_unparseable"),
        F.trim("ssn_id_number").alias("ssn_id_number"),
        F.trim("country").alias("country_raw"),
        F.trim("occupation_business_type").alias("occupation_business_type"),
        pep.alias("pep_flag"),
        flag_unparseable(F.col("pep_flag"), pep).alias("is_pep_flag_unparseable"),
        F.trim("risk_rating").alias("risk_rating"),
        parse_date(F.col("onboarding_date")).alias("onboarding_date"),
        parse_date(F.col("kyc_review_date")).alias("kyc_review_date"),
    )


def resolve_entities(typed: DataFrame) -> DataFrame:
    """Add `customer_id_resolved`: the smallest ID sharing the row's name key and birth date.

    NULL keys match each other. The smallest ID per key is a map-side combined
    aggregate, so a very common key (for example, missing name and birth date)
    never lands whole in one task; the join back is split by adaptive skew
    handling when one key is hot.
    """
    smallest = typed.groupBy("name_key", "dob").agg(F.min("customer_id").alias("customer_id_resolved"))
    t, s = typed.alias("t"), smallest.alias("s")
    cond = F.col("t.name_key").eqNullSafe(F.col("s.name_key")) & F.col("t.dob").eqNullSafe(F.col("s.dob"))
    return t.join(s, cond, "inner").select("t.*", "s.customer_id_resolved")


def entity_map(resolved: DataFrame) -> DataFrame:
    """One row per raw customer row: its ID and the entity ID it resolves to."""
    return resolved.select("customer_id", "customer_id_resolved")


def merge_customers(resolved: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One silver row per resolved entity: each attribute's own minimum, flags OR-ed, IDs listed."""
    merged = resolved.groupBy("customer_id_resolved").agg(
        F.array_join(F.array_sort(F.collect_set("customer_id")), ";").alias("customer_id_raw_list"),
        F.min("full_name").alias("full_name_standardized"),
        F.min("dob").alias("dob"),
        F.bool_or("is_dob_unparseable").alias("is_dob_unparseable"),
        F.min("ssn_id_number").alias("ssn_id_number"),
        F.min("country_raw").alias("country_min"),
        F.min("occupation_business_type").alias("occupation_business_type"),
        F.bool_or("pep_flag").alias("pep_flag"),
        F.bool_or("is_pep_flag_unparseable").alias("is_pep_flag_unparseable"),
        F.min("risk_rating").alias("risk_rating"),
        F.min("onboarding_date").alias("onboarding_date"),
        F.min("kyc_review_date").alias("kyc_review_date"),
    )
    return merged.select(
        "customer_id_resolved",
        "customer_id_raw_list",
        "full_name_standardized",
        "dob",
        "is_dob_unparseable",
        (F.lit(as_of.year) - F.year("dob")).cast("int").alias("age_years"),
        "ssn_id_number",
        F.coalesce(F.col("ssn_id_number").rlike(ID_NUMBER_PATTERN), F.lit(False)).alias("is_id_format_valid"),
        standardize_country(F.col("country_min")).alias("country_standardized"),
        "occupation_business_type",
        F.col("occupation_business_type").isNull().alias("is_business_type_missing"),
        "pep_flag",
        "is_pep_flag_unparseable",
        "risk_rating",
        "onboarding_date",
        "kyc_review_date",
    )


# ----------------------------------------------------------------- accounts

def clean_accounts(raw: DataFrame, entity_map_df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Accounts linked to a known customer, with parsed open date, age in days and new flag.

    An inner join on the raw customer ID: every matching pair is a row, so
    accounts of unknown customers drop out and repeated IDs repeat rows.
    """
    open_date = parse_date(F.col("a.open_date"))
    age = F.datediff(F.lit(as_of), open_date)
    a, m = raw.alias("a"), entity_map_df.alias("m")
    return a.join(m, F.col("a.customer_id") == F.col("m.customer_id"), "inner").select(
        F.col("a.account_id").alias("account_id"),
        F.col("m.customer_id_resolved").alias("customer_id_resolved"),
        F.lower(F.trim("a.account_type")).alias("account_type"),
        open_date.alias("open_date"),
        flag_unparseable(F.col("a.open_date"), open_date).alias("is_open_date_unparseable"),
        age.cast("int").alias("account_age_days"),
        (age < NEW_ACCOUNT_DAYS).alias("is_new_account_flag"),
        F.lower(F.trim("a.status")).alias("status"),
    )


# ---------------------------------------------------------------- watchlist

def clean_watchlist(raw: DataFrame) -> DataFrame:
    """Sanctions list rows with standardized name, type, country and program."""
    return raw.select(
        "watchlist_id",
        F.upper(F.trim("entity_name")).alias("entity_name_standardized"),
        F.lower(F.trim("entity_type")).alias("entity_type"),
        standardize_country(F.col("country")).alias("country_standardized"),
        F.trim("program").alias("program"),
        parse_date(F.col("list_date")).alias("list_date"),
    )


def high_risk_countries(watchlist: DataFrame) -> DataFrame:
    """Every distinct standardized country with at least one listed entity."""
    return watchlist.where(F.col("country_standardized").isNotNull()).select(
        F.col("country_standardized").alias("country")
    ).distinct()


# ------------------------------------------------------------- transactions

def type_transactions(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed transactions: exact amounts and timestamps with flags, normalized codes.

    Columns named in `keep` are passed through unchanged after the typed ones.
    """
    amount = parse_amount(F.col("amount"))
    ts = parse_timestamp(F.col("transaction_timestamp"))
    return raw.select(
        "transaction_id",
        "account_id",
        "counterparty_id",
        F.trim("counterparty_name").alias("counterparty_name"),
        standardize_country(F.col("counterparty_country")).alias("counterparty_country_standardized"),
        amount.alias("amount_usd"),
        flag_unparseable(F.col("amount"), amount).alias("is_amount_unparseable"),
        F.upper(F.trim("channel")).alias("channel"),
        F.lower(F.trim("direction")).alias("direction"),
        ts.alias("transaction_timestamp"),
        flag_unparseable(F.col("transaction_timestamp"), ts).alias("is_txn_timestamp_unparseable"),
        *(keep or []),
    )


def last_activity(timed: DataFrame, length: int, reach: int) -> DataFrame:
    """Each account's last active time before a bucket of `length` microseconds, if it was over `reach` before its start."""
    active = timed.where(F.col("_us").isNotNull()).groupBy("account_id", F.floor(F.col("_us") / F.lit(length)).alias("_bucket")).agg(
        F.max("_us").alias("_us"), F.max("transaction_date").alias("transaction_date"))
    earlier = Window.partitionBy("account_id").orderBy("_bucket")
    return active.select("account_id", "_bucket", *(F.lag(c).over(earlier).alias(c) for c in ("_us", "transaction_date"))).where(
        F.col("_us") < F.col("_bucket") * F.lit(length) - reach)


# Order of rows sharing a timestamp when finding the previous transaction:
# transaction ID first, then the remaining fields so corrections order stably.
GAP_TIE_BREAK = ("transaction_id", "amount_usd", "counterparty_id", "counterparty_name",
                 "counterparty_country_standardized", "channel", "direction")


# A bucket of an account's history spans so many velocity windows.
WINDOWS_PER_BUCKET = 4


def add_velocity_and_gaps(typed: DataFrame, window_days: int = VELOCITY_WINDOW_DAYS) -> DataFrame:
    """Add `transaction_date`, the trailing 7-day sum and count, and days since the previous row.

    Frame of a row at time t: the account's rows with time in [t - 7 days, t],
    ties and repeats included; NULL amounts count but add nothing; NULL-time
    rows form one frame per account. The previous row orders by time (NULL
    last) then transaction ID, and the gap is in calendar days. Rows are
    partitioned by (account, 4-week bucket), so a settlement account holding a
    large share of all rows is spread over many tasks. The week before a bucket
    comes along as context with times and amounts only, and an older last
    activity as a single row, so whole rows are shuffled and sorted once.
    """
    width = window_days * MICROS_PER_DAY
    length = WINDOWS_PER_BUCKET * width
    timed = typed.withColumn("transaction_date", F.to_date("transaction_timestamp")).withColumn(
        "_us", epoch_micros(F.col("transaction_timestamp"))
    )
    context = ("account_id", "transaction_date", "amount_usd", "_us", "_bucket", "_owner")
    bucketed = with_window_buckets(timed, "_us", width, length=length)
    rows = bucketed.select(*context, *(F.when(F.col("_owner"), F.col(c)).alias(c) for c in bucketed.columns if c not in context))
    rows = rows.unionByName(last_activity(timed, length, width).withColumn("_owner", F.lit(False)), allowMissingColumns=True)

    history = Window.partitionBy("account_id", "_bucket")
    in_order = history.orderBy("_us", *[F.col(c).asc_nulls_last() for c in GAP_TIE_BREAK])
    so_far = history.orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out_of_frame = history.orderBy("_us").rangeBetween(Window.unboundedPreceding, -width - 1)

    def trailing(value):
        gone = F.when(F.col("_us").isNotNull(), F.sum(value).over(out_of_frame))
        return F.sum(value).over(so_far) - F.coalesce(gone, value - value)

    # the second window keeps the order of the first
    gaps = rows.withColumn("days_since_last_txn", F.datediff("transaction_date", F.lag("transaction_date").over(in_order)))
    out = gaps.withColumns({
        "rolling_7day_txn_sum": trailing(F.coalesce("amount_usd", F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)"),
        "txn_count_velocity_7day": trailing(F.lit(1)).cast("long"),
    })
    return out.where(F.col("_owner")).select(*typed.columns, "transaction_date", "rolling_7day_txn_sum", "txn_count_velocity_7day",
                                             "days_since_last_txn")


def flag_high_risk(txns: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `is_high_risk_counterparty_country`: the standardized country is listed (never NULL)."""
    listed = bounded_broadcast(countries.select(F.col("country").alias("_listed")).distinct())
    joined = txns.join(listed, txns["counterparty_country_standardized"] == listed["_listed"], "left")
    return joined.withColumn("is_high_risk_counterparty_country", F.col("_listed").isNotNull()).drop("_listed")


def enrich_transactions(typed: DataFrame, countries: DataFrame, window_days: int = VELOCITY_WINDOW_DAYS) -> DataFrame:
    """Silver transactions: typed rows plus date, velocity, day gaps and the high-risk flag."""
    return flag_high_risk(add_velocity_and_gaps(typed, window_days), countries)


SILVER_TRANSACTION_COLUMNS = [
    "transaction_id", "account_id", "counterparty_id", "counterparty_name", "counterparty_country_standardized",
    "amount_usd", "is_amount_unparseable", "channel", "direction", "transaction_timestamp",
    "is_txn_timestamp_unparseable", "transaction_date", "rolling_7day_txn_sum", "txn_count_velocity_7day",
    "days_since_last_txn", "is_high_risk_counterparty_country",
]


def country_spellings(raw_customer: DataFrame, raw_transactions: DataFrame, raw_watchlist: DataFrame) -> DataFrame:
    """Every distinct raw country spelling across the three feeds, its standard form and row count."""
    values = (
        raw_customer.select(F.col("country").alias("raw_value"))
        .unionAll(raw_transactions.select(F.col("counterparty_country").alias("raw_value")))
        .unionAll(raw_watchlist.select(F.col("country").alias("raw_value")))
        .where(F.col("raw_value").isNotNull())
    )
    return values.groupBy("raw_value").agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_value", standardize_country(F.col("raw_value")).alias("standardized"), "row_count"
    )
