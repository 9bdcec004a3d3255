"""Investigator and feed-health analytics over silver and raw tables.

All of these are aggregations; where a result needs distinct counts per busy
key, the pairs are de-duplicated first (map-side) and then counted, so no
single task ever holds a whole busy account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import CHANNELS, DIRECTIONS
from tidewatch.functions.parsing import parse_amount, parse_timestamp
from tidewatch.operators.common import bounded_broadcast

LOAD_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CTR_AMOUNT = "10000.00"


def parse_load_timestamp(c):
    """Feed arrival time: strictly `yyyy-MM-dd HH:mm:ss`."""
    return F.when(c.rlike(LOAD_TIMESTAMP_PATTERN), c).try_cast("timestamp_ntz")


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def orphan_transaction_summary(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account ID used by transactions but missing from the account master: rows, dollars, date span."""
    orphans = txns.join(accounts.select("account_id").distinct(), "account_id", "left_anti")
    return orphans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _zero_sum(F.col("amount_usd")).alias("total_amount_usd"),
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
    )


def late_arrival_report(raw_txns: DataFrame) -> DataFrame:
    """Per load day: rows received, rows more than a day late, unparseable event times, largest lag."""
    load_date = F.to_date(parse_load_timestamp(F.col("load_timestamp")))
    event_date = F.to_date(parse_timestamp(F.col("transaction_timestamp")))
    rows = raw_txns.select(load_date.alias("load_date"), event_date.alias("_event_date")).where(
        F.col("load_date").isNotNull()
    )
    lag = F.datediff("load_date", "_event_date")
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(lag > 1).alias("late_rows"),
        F.count_if(F.col("_event_date").isNull()).alias("unparseable_event_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def duplicate_record_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, key) seen more than once: copies and distinct versions ignoring load time."""
    parts = []
    for feed, df in feeds.items():
        key = df.columns[0]
        content = [c for c in df.columns if c != "load_timestamp"]
        versions = df.select(*content).groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
        g = versions.groupBy(key).agg(
            F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("distinct_versions")
        ).where(F.col("copies") > 1)
        parts.append(g.select(F.lit(feed).alias("feed"), F.col(key).alias("record_id"), "copies", "distinct_versions",
                              (F.col("distinct_versions") > 1).alias("is_conflicting")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def customer_risk_profile(customers: DataFrame, base_risk: DataFrame, accounts: DataFrame, txns: DataFrame,
                          candidates: DataFrame) -> DataFrame:
    """One investigator row per resolved customer: risk, accounts, transaction volume and alerts."""
    per_account = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_txn"),
        F.sum("amount_usd").alias("_amt"),
        F.count_if(F.col("is_high_risk_counterparty_country")).alias("_hr"),
    )
    alerts = candidates.groupBy("account_id").agg(F.count(F.lit(1)).alias("_alerts"))
    links = accounts.select("customer_id_resolved", "account_id").distinct()
    per_customer = (
        links.join(per_account, "account_id", "left").join(alerts, "account_id", "left")
        .groupBy("customer_id_resolved").agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum(F.coalesce("_txn", F.lit(0))).cast("long").alias("txn_count"),
            _zero_sum(F.col("_amt")).alias("total_amount_usd"),
            F.sum(F.coalesce("_hr", F.lit(0))).cast("long").alias("high_risk_txn_count"),
            F.sum(F.coalesce("_alerts", F.lit(0))).cast("long").alias("alert_count"),
        )
    )
    prof = customers.select("customer_id_resolved", "risk_rating", "pep_flag").join(
        base_risk, "customer_id_resolved", "left"
    ).join(per_customer, "customer_id_resolved", "left")
    return prof.select(
        "customer_id_resolved", "risk_rating", "pep_flag", "customer_base_risk_score",
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("total_amount_usd", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amount_usd"),
        F.coalesce("high_risk_txn_count", F.lit(0)).cast("long").alias("high_risk_txn_count"),
        F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"),
    )


def account_monthly_activity(txns: DataFrame) -> DataFrame:
    """Per account and month: inflow, outflow, counts, cash count and distinct counterparties."""
    rows = txns.where(F.col("transaction_date").isNotNull()).withColumn(
        "month_start", F.trunc("transaction_date", "month")
    )
    totals = rows.groupBy("account_id", "month_start").agg(
        _zero_sum(F.when(F.col("direction") == "credit", F.col("amount_usd"))).alias("credit_amount"),
        _zero_sum(F.when(F.col("direction") == "debit", F.col("amount_usd"))).alias("debit_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("channel") == "CASH").alias("cash_count"),
    )
    cps = (
        rows.where(F.col("counterparty_id").isNotNull()).select("account_id", "month_start", "counterparty_id").distinct()
        .groupBy("account_id", "month_start").agg(F.count(F.lit(1)).alias("distinct_counterparties"))
    )
    out = totals.join(cps, ["account_id", "month_start"], "left")
    return out.select("account_id", "month_start", "credit_amount", "debit_amount", "txn_count", "cash_count",
                      F.coalesce("distinct_counterparties", F.lit(0)).cast("long").alias("distinct_counterparties"))


def _distinct_count(df: DataFrame, key: str, value, name: str) -> DataFrame:
    return (df.select(key, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias(name)))


def counterparty_exposure(txns: DataFrame) -> DataFrame:
    """Per counterparty: volume, accounts touched, countries used, high-risk rows and name variants."""
    rows = txns.where(F.col("counterparty_id").isNotNull())
    base = rows.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount_usd"),
        F.count_if(F.col("is_high_risk_counterparty_country")).alias("high_risk_txn_count"),
    )
    accounts = _distinct_count(rows, "counterparty_id", F.col("account_id"), "account_count")
    countries = _distinct_count(rows, "counterparty_id", F.col("counterparty_country_standardized"), "country_count")
    names = _distinct_count(rows, "counterparty_id", F.upper(F.trim("counterparty_name")), "name_variants")
    out = base.join(accounts, "counterparty_id", "left").join(countries, "counterparty_id", "left").join(
        names, "counterparty_id", "left")
    return out.select(
        "counterparty_id", "txn_count", "total_amount_usd",
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        F.coalesce("country_count", F.lit(0)).cast("long").alias("country_count"),
        "high_risk_txn_count",
        F.coalesce("name_variants", F.lit(0)).cast("long").alias("name_variants"),
    )


def screening_key(c) -> F.Column:
    """Name normalized for screening: upper case, letters A-Z and digits only."""
    return F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")


def watchlist_name_screen(txns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every (transaction row, listed entity) whose normalized names are equal and non-empty."""
    listed = bounded_broadcast(
        watchlist.select("watchlist_id", "entity_name_standardized", "program",
                         screening_key(F.col("entity_name_standardized")).alias("_key"))
        .where(F.col("_key") != "")
    )
    t = txns.select("transaction_id", "account_id", "counterparty_name",
                    screening_key(F.col("counterparty_name")).alias("_key")).where(F.col("_key") != "")
    return t.join(listed, "_key", "inner").select(
        "transaction_id", "account_id", "counterparty_name", "watchlist_id", "entity_name_standardized", "program"
    )


def watchlist_fuzzy_name_screen(txns: DataFrame, watchlist: DataFrame, min_similarity: float = 0.85) -> DataFrame:
    """Distinct counterparty names within edit-distance similarity of a listed name.

    similarity = 1 - distance / longer length. It can only reach
    `min_similarity` when the two lengths are close, so each listed name is
    expanded into the exact range of counterparty-name lengths it can match
    and joined on length: an equi-join that never forms the full cross product,
    and loses no pair.
    """
    names = (
        txns.select(screening_key(F.col("counterparty_name")).alias("counterparty_name_key"), "account_id")
        .where(F.col("counterparty_name_key") != "")
        .groupBy("counterparty_name_key")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.countDistinct("account_id").alias("account_count"))
        .withColumn("_len", F.length("counterparty_name_key"))
    )
    listed = (
        watchlist.select(screening_key(F.col("entity_name_standardized")).alias("entity_name_key"))
        .where(F.col("entity_name_key") != "").distinct()
        .withColumn("_wlen", F.length("entity_name_key"))
        .withColumn("_len", F.explode(F.sequence(
            F.ceil(F.col("_wlen") * F.lit(min_similarity)).cast("int"),
            F.floor(F.col("_wlen") / F.lit(min_similarity)).cast("int"))))
    )
    pairs = names.join(bounded_broadcast(listed), "_len", "inner")
    longer = F.greatest(F.col("_len"), F.col("_wlen"))
    dist = F.levenshtein("counterparty_name_key", "entity_name_key")
    scored = pairs.withColumn("similarity", F.lit(1.0) - dist / longer)
    return scored.where(F.col("similarity") >= F.lit(min_similarity)).select(
        "counterparty_name_key", "entity_name_key", F.round("similarity", 4).alias("similarity"), "txn_count", "account_count"
    )


def below_threshold_sample(txns: DataFrame, params: DataFrame, seed: int = 42, fraction_denominator: int = 10,
                           buckets: int = 4096) -> DataFrame:
    """A seeded uniform sample without replacement of ceil(n / 10) rows just under each amount rule.

    Every population row gets a key hashed from the seed and its content, so the
    sample does not depend on file layout or row order; the k smallest keys per
    rule are taken without ranking the whole population in one task: key
    counts per (rule, key bucket) locate the bucket holding the k-th key, and
    only that bucket is ranked.
    """
    frames = []
    for r in params.where(F.col("rule_type").isin("ctr_threshold", "high_risk_country")).toLocalIterator():
        cond = (F.col("amount_usd") >= F.lit(r["min_amt"]) * F.lit(0.9).cast("decimal(2,1)")) & (
            F.col("amount_usd") < F.lit(r["min_amt"]))
        if r["rule_type"] == "high_risk_country":
            cond = cond & F.col("is_high_risk_counterparty_country")
        frames.append(txns.where(cond).select(F.lit(r["rule_id"]).alias("rule_id"), "transaction_id", "account_id",
                                              "amount_usd"))
    if not frames:
        return txns.select(F.lit(None).cast("string").alias("rule_id"), "transaction_id", "account_id",
                           "amount_usd").limit(0)
    pop = reduce(lambda a, b: a.unionByName(b), frames).withColumn(
        "_u", F.pmod(F.xxhash64(F.lit(seed), "rule_id", "transaction_id", "account_id", "amount_usd"), F.lit(1 << 53)) / F.lit(
            float(1 << 53)))
    pop = pop.withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    counts = pop.groupBy("rule_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("rule_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_n").over(Window.partitionBy("rule_id"))
    plan = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_k", F.ceil(total / F.lit(fraction_denominator)))
    plan = plan.withColumn("_before", F.col("_cum") - F.col("_n")).where(F.col("_before") < F.col("_k")).select(
        "rule_id", "_b", "_before", "_k", (F.col("_cum") <= F.col("_k")).alias("_whole"))
    picked = pop.join(F.broadcast(plan), ["rule_id", "_b"], "inner")
    rank = F.row_number().over(Window.partitionBy("rule_id", "_b").orderBy("_u", "transaction_id"))
    taken = picked.where(F.col("_whole")).unionByName(
        picked.where(~F.col("_whole")).withColumn("_r", rank).where(F.col("_before") + F.col("_r") <= F.col("_k")).drop("_r")
    )
    return taken.select("rule_id", "transaction_id", "account_id", "amount_usd")


def first_counterparty_contact(txns: DataFrame) -> DataFrame:
    """Per (account, counterparty): the first transaction by time (ties by ID) and the pair's row count."""
    rows = txns.where(F.col("transaction_timestamp").isNotNull() & F.col("counterparty_id").isNotNull())
    first = rows.groupBy("account_id", "counterparty_id").agg(
        F.min(F.struct("transaction_timestamp", "transaction_id", "amount_usd",
                       "is_high_risk_counterparty_country")).alias("_f"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    return first.select(
        "account_id", "counterparty_id", F.col("_f.transaction_id").alias("transaction_id"),
        F.col("_f.transaction_timestamp").alias("first_time"), F.col("_f.amount_usd").alias("first_amount_usd"),
        F.col("_f.is_high_risk_counterparty_country").alias("is_high_risk_counterparty_country"), "txn_count",
    )


def distinct_counterparties_per_account(raw_txns: DataFrame) -> DataFrame:
    """Per account: distinct non-NULL counterparties and row count.

    Counted exactly by first de-duplicating (account, counterparty) pairs
    map-side; this shuffles distinct pairs, which is smaller than one
    fixed-size cardinality sketch per account when accounts are many.
    """
    rows = raw_txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    cps = _distinct_count(raw_txns, "account_id", F.col("counterparty_id"), "approx_counterparties")
    return rows.join(cps, "account_id", "left").select(
        "account_id", F.coalesce("approx_counterparties", F.lit(0)).cast("long").alias("approx_counterparties"),
        "txn_count")


def amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (channel, direction): exact row count and approximate 50th, 90th and 99th amount percentiles."""
    rows = txns.where(F.col("amount_usd").isNotNull())
    q = rows.groupBy("channel", "direction").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("channel", "direction", "txn_count",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_counterparties(raw_txns: DataFrame, top: int = 100) -> DataFrame:
    """The `top` counterparties by row count (counts are exact; ties by ID)."""
    counts = raw_txns.where(F.col("counterparty_id").isNotNull()).groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("approx_count"))
    best = counts.orderBy(F.col("approx_count").desc(), "counterparty_id").limit(top)
    w = Window.orderBy(F.col("approx_count").desc(), "counterparty_id")
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_active_accounts(txns: DataFrame) -> DataFrame:
    """Per transaction date: row count and distinct accounts and counterparties (pairs de-duplicated first)."""
    rows = txns.where(F.col("transaction_date").isNotNull())
    base = rows.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("txn_count"))
    acc = _distinct_count(rows, "transaction_date", F.col("account_id"), "approx_accounts")
    cps = _distinct_count(rows, "transaction_date", F.col("counterparty_id"), "approx_counterparties")
    out = base.join(acc, "transaction_date", "left").join(cps, "transaction_date", "left")
    return out.select("transaction_date", "txn_count",
                      F.coalesce("approx_accounts", F.lit(0)).cast("long").alias("approx_accounts"),
                      F.coalesce("approx_counterparties", F.lit(0)).cast("long").alias("approx_counterparties"))


def daily_cash_aggregation(txns: DataFrame, ranked_accounts: DataFrame, threshold: str = CTR_AMOUNT) -> DataFrame:
    """Per customer, day and direction: cash totals at or over the reporting threshold; split deposits flagged."""
    owners = ranked_accounts.where(F.col("rn") == 1).select("account_id", "customer_id_resolved")
    cash = txns.where((F.col("channel") == "CASH") & F.col("amount_usd").isNotNull()
                      & F.col("transaction_date").isNotNull()).select("account_id", "transaction_date", "direction",
                                                                      "amount_usd")
    g = cash.join(owners, "account_id", "inner").groupBy("customer_id_resolved", "transaction_date", "direction").agg(
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount_usd"),
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("account_id").alias("account_count"),
        F.max("amount_usd").cast("decimal(18,2)").alias("max_single_amount"),
    )
    limit = F.lit(threshold).cast("decimal(18,2)")
    return g.where(F.col("total_amount_usd") >= limit).withColumn("is_split", F.col("max_single_amount") < limit)


def account_behavior_shift(monthly: DataFrame, min_history: int = 3, z_limit: float = 3.0) -> DataFrame:
    """Account-months whose debit total departs from the account's own earlier months (z-score)."""
    w = Window.partitionBy("account_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("debit_amount").cast("double")
    hist = monthly.select("account_id", "month_start", "debit_amount").withColumns({
        "_n": F.count(F.lit(1)).over(w),
        "baseline_mean": F.avg(x).over(w),
        "baseline_sd": F.stddev_pop(x).over(w),
    }).where(F.col("_n") >= min_history)
    z = F.when(F.col("baseline_sd") != 0, (x - F.col("baseline_mean")) / F.col("baseline_sd"))
    return hist.withColumn("z_score", z).select(
        "account_id", "month_start", "debit_amount", "baseline_mean", "baseline_sd", "z_score",
        (F.col("z_score") >= z_limit).alias("is_shift"))


def customer_rating_versions(raw_customer: DataFrame) -> DataFrame:
    """Risk-rating history per customer from successive deliveries: one row per version."""
    rows = raw_customer.select(
        "customer_id", F.trim("risk_rating").alias("risk_rating"),
        parse_load_timestamp(F.col("load_timestamp")).alias("_loaded"),
    ).where(F.col("_loaded").isNotNull()).distinct()
    order = Window.partitionBy("customer_id").orderBy("_loaded", F.col("risk_rating").asc_nulls_first())
    prev = F.lag("risk_rating").over(order)
    first = F.row_number().over(order) == 1
    starts = rows.withColumn("_start", first | ~prev.eqNullSafe(F.col("risk_rating"))).where(F.col("_start"))
    nxt = Window.partitionBy("customer_id").orderBy("_loaded", F.col("risk_rating").asc_nulls_first())
    return starts.select(
        "customer_id", "risk_rating", F.col("_loaded").alias("valid_from"),
        F.lead("_loaded").over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


VALIDATION_RULES = ("amount_unparseable", "amount_missing", "amount_negative", "timestamp_unparseable",
                    "timestamp_missing", "channel_unknown", "direction_unknown", "account_unknown")


def validate_transaction_rows(raw_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw transaction rows with `reasons`: failed rule names joined by ';' (NULL when the row passes)."""
    known = accounts.select(F.col("account_id").alias("_known")).distinct()
    rows = raw_txns.join(known, raw_txns["account_id"] == known["_known"], "left")
    amount = parse_amount(F.col("amount"))
    ts = parse_timestamp(F.col("transaction_timestamp"))
    failed = {
        "amount_unparseable": F.col("amount").isNotNull() & amount.isNull(),
        "amount_missing": F.col("amount").isNull(),
        "amount_negative": amount < 0,
        "timestamp_unparseable": F.col("transaction_timestamp").isNotNull() & ts.isNull(),
        "timestamp_missing": F.col("transaction_timestamp").isNull(),
        "channel_unknown": ~F.coalesce(F.upper(F.trim("channel")).isin(*CHANNELS), F.lit(False)),
        "direction_unknown": ~F.coalesce(F.lower(F.trim("direction")).isin(*DIRECTIONS), F.lit(False)),
        "account_unknown": F.col("_known").isNull(),
    }
    reasons = F.concat_ws(";", *[F.when(F.coalesce(failed[n], F.lit(False)), F.lit(n)) for n in VALIDATION_RULES])
    return rows.withColumn("reasons", F.when(reasons != "", reasons)).drop("_known")


def account_alert_overlap(candidates: DataFrame, min_rules: int = 2) -> DataFrame:
    """Accounts alerted by at least `min_rules` distinct rules, for investigator triage.

    Per account: the distinct rules that fired (sorted, ';'-joined), alert
    rows, the highest risk score and the first and last alert dates.
    """
    per_rule = candidates.groupBy("account_id", "rule_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("risk_score").alias("_max"),
        F.min("alert_date").alias("_first"), F.max("alert_date").alias("_last"))
    per_account = per_rule.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rule_count"),
        F.array_join(F.array_sort(F.collect_list("rule_id")), ";").alias("rules"),
        F.sum("_n").cast("long").alias("alert_count"),
        F.max("_max").alias("max_risk_score"),
        F.min("_first").alias("first_alert_date"),
        F.max("_last").alias("last_alert_date"),
    )
    return per_account.where(F.col("rule_count") >= min_rules)
