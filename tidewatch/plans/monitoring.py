"""The nightly monitoring run: raw feeds -> silver -> alerts -> star schema -> audit.

`MonitoringRun` names every table of the run and builds each one at most once:
the first request writes it as Parquet under the run folder, and later
requests (from any job in the same or a restarted process) read it back.
Writing each stage cuts the lineage, so a lost executor recomputes one stage,
not the whole chain, and a stopped run resumes at the first missing table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import AS_OF, DISPOSITION_SEED
from tidewatch.operators import cleanse, kpis, quality, rules, scoring, star
from tidewatch.operators.merge import give_unique_keys, has_unique
from tidewatch.session import checkpoint_root
from tidewatch.sources.storage import TableStore, list_dir, path_exists
from tidewatch.sources.tables import read_case_outcomes, read_feed_table

INPUT_TABLES = ("raw_customer", "raw_account", "raw_transactions", "raw_watchlist", "raw_rule", "case_outcomes")

MONITORING_SOURCES = ("functions", "operators", "plans", "sources")


def _code_fingerprint() -> str:
    """Digest of the monitoring sources, so tables written by other code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.md5()
    for folder, _, files in sorted(w for part in MONITORING_SOURCES for w in os.walk(os.path.join(root, part))):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


def _absolute(source_dir: str) -> str:
    return source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Digest of the input location and each input's files (name, size, modification time)."""
    h = hashlib.md5(_absolute(source_dir).encode())
    base = source_dir.rstrip("/")
    for name in INPUT_TABLES:
        path = f"{base}/{name}.parquet"
        entries = list_dir(spark, path)
        h.update(f"{name}:{sorted(entries)}".encode())
    return h.hexdigest()[:16]


HISTORY_SCHEMA = "run_dir string, source_dir string, input_key string, as_of date, finished_at timestamp"


def delivery_date(source_dir: str) -> dt.date | None:
    """The date that names a feed folder, as in landing/2026-06-30, if one does."""
    name = source_dir.rstrip("/").rsplit("/", 1)[-1]
    try:
        return dt.date.fromisoformat(name)
    except ValueError:
        return None


def _history_path(spark: SparkSession, source_dir: str) -> str:
    """Where complete runs are listed: one list for all dated folders side by side, else one per folder."""
    series = _absolute(source_dir)
    if delivery_date(series):
        series = series.rsplit("/", 1)[0]
    return f"{checkpoint_root(spark)}/tidewatch-history/{hashlib.md5(series.encode()).hexdigest()[:16]}"


def complete_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The runs over a feed folder, or over the dated folders beside it, of which every table was written."""
    path = _history_path(spark, source_dir)
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def previous_run(spark: SparkSession, source_dir: str, input_key: str) -> MonitoringRun | None:
    """The last complete run before this one: over an earlier dated folder, or over other contents of the same folder.

    A run repeated over the same contents thus has the same predecessor, and
    finds the tables that it has already written.
    """
    earlier = complete_runs(spark, source_dir).where(F.col("input_key") != input_key)
    if delivery_date(source_dir):
        earlier = earlier.where(F.col("as_of") <= F.lit(delivery_date(source_dir)))
    latest = earlier.orderBy(F.desc("as_of"), F.desc("finished_at"), "run_dir").first()
    if latest is None:
        return None
    if not path_exists(spark, latest["run_dir"]):
        raise FileNotFoundError(f"the tables of the previous run are missing: {latest['run_dir']}")
    return MonitoringRun(spark, latest["source_dir"], run_dir=latest["run_dir"], as_of=latest["as_of"])


class MonitoringRun:
    """All tables of one monitoring run over `source_dir`, written under `run_dir`.

    The dimensions, the transaction fact and the risk snapshot are merged with those of `prev`.
    """

    def __init__(self, spark: SparkSession, source_dir: str, run_dir: str | None = None, as_of: dt.date = AS_OF,
                 run_ts: dt.datetime | None = None, seed: int = DISPOSITION_SEED, prev: "MonitoringRun | None" = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.as_of = as_of
        self.seed = seed
        self.prev = prev
        self.input_key = input_fingerprint(spark, source_dir)
        if run_dir is None:
            key = f"{self.input_key}-{_code_fingerprint()}-{as_of.isoformat()}-{seed}"
            if prev is not None:
                key += f"-after-{hashlib.md5(prev.store.root.encode()).hexdigest()[:12]}"
            run_dir = f"{checkpoint_root(spark)}/tidewatch-runs/{key}"
        self.store = TableStore(spark, run_dir)
        self._run_ts = run_ts
        self._dimensions: dict[str, DataFrame] = {}

    # The run's single time stamp, fixed when first needed and kept with the run.
    @cached_property
    def run_ts(self) -> dt.datetime:
        if self._run_ts is not None:
            return self._run_ts
        stamp = self.store.table(
            "run_info",
            lambda: self.spark.range(1).selectExpr("cast(date_trunc('SECOND', localtimestamp()) as timestamp_ntz) as run_ts"),
        )
        return stamp.collect()[0]["run_ts"]

    def raw(self, name: str) -> DataFrame:
        return read_feed_table(self.spark, self.source_dir, name)

    @cached_property
    def case_outcomes(self) -> DataFrame:
        return read_case_outcomes(self.spark, self.source_dir)

    def _t(self, name, build, partition_by=None) -> DataFrame:
        return self.store.table(name, build, partition_by)

    # ------------------------------------------------------------- silver
    @property
    def customers_resolved(self) -> DataFrame:
        return self._t("silver/tmp_customer_typed",
                       lambda: cleanse.resolve_entities(cleanse.type_customers(self.raw("raw_customer"))))

    @property
    def customer_entity_map(self) -> DataFrame:
        return self._t("silver/customer_entity_map", lambda: cleanse.entity_map(self.customers_resolved))

    @property
    def customers(self) -> DataFrame:
        return self._t("silver/customer", lambda: cleanse.merge_customers(self.customers_resolved, self.as_of))

    @property
    def accounts(self) -> DataFrame:
        return self._t("silver/account",
                       lambda: cleanse.clean_accounts(self.raw("raw_account"), self.customer_entity_map, self.as_of))

    @property
    def watchlist(self) -> DataFrame:
        return self._t("silver/watchlist", lambda: cleanse.clean_watchlist(self.raw("raw_watchlist")))

    @property
    def high_risk_countries(self) -> DataFrame:
        return self._t("silver/tmp_high_risk_countries", lambda: cleanse.high_risk_countries(self.watchlist))

    @property
    def typed_transactions(self) -> DataFrame:
        return self._t("silver/tmp_transactions_typed", lambda: cleanse.type_transactions(self.raw("raw_transactions")))

    @property
    def transactions(self) -> DataFrame:
        return self._t("silver/transactions",
                       lambda: cleanse.enrich_transactions(self.typed_transactions, self.high_risk_countries)
                       .select(*cleanse.SILVER_TRANSACTION_COLUMNS))

    # --------------------------------------------------------------- rules
    @property
    def rule_params(self) -> DataFrame:
        return self._t("gold/tmp_rule_params", lambda: rules.rule_params(self.raw("raw_rule")))

    @property
    def structuring_hits(self) -> DataFrame:
        return self._t("gold/tmp_structuring_hits", lambda: rules.detect_structuring(self.transactions, self.rule_params))

    @property
    def rapid_movement_hits(self) -> DataFrame:
        return self._t("gold/tmp_rapid_movement_hits",
                       lambda: rules.detect_rapid_movement(self.transactions, self.rule_params))

    @property
    def high_risk_country_hits(self) -> DataFrame:
        return self._t("gold/tmp_high_risk_country_hits",
                       lambda: rules.detect_high_risk_country(self.transactions, self.rule_params))

    @property
    def ctr_hits(self) -> DataFrame:
        return self._t("gold/tmp_ctr_hits", lambda: rules.detect_ctr_threshold(self.transactions, self.rule_params))

    @property
    def customer_base_risk(self) -> DataFrame:
        return self._t("gold/tmp_customer_base_risk",
                       lambda: scoring.customer_base_risk(self.customers, self.accounts, self.high_risk_countries))

    @property
    def ranked_accounts(self) -> DataFrame:
        return self._t("gold/tmp_account_dedup", lambda: scoring.rank_accounts(self.accounts))

    @property
    def alert_candidates(self) -> DataFrame:
        def build():
            hits = scoring.union_hits(self.structuring_hits, self.rapid_movement_hits, self.high_risk_country_hits,
                                      self.ctr_hits)
            return scoring.score_alerts(hits, self.rule_params, self.ranked_accounts, self.customer_base_risk,
                                        self.transactions)
        return self._t("gold/alert_candidates", build)

    @property
    def alerts(self) -> DataFrame:
        return self._t("gold/alerts", lambda: scoring.generate_dispositions(self.alert_candidates, self.seed))

    # ---------------------------------------------------------------- star
    def _prev(self, attr: str) -> DataFrame | None:
        return getattr(self.prev, attr) if self.prev is not None else None

    @property
    def dim_date(self) -> DataFrame:
        return self._t("gold/dim_date", lambda: star.dim_date(self.spark, self.as_of, self._prev("dim_date")))

    def _dimension(self, name: str, key: str, natural: list[str], build) -> DataFrame:
        """A stored dimension; if a new row was given the key of another, a second version with a key for each row."""
        if name not in self._dimensions:
            table = self._t(f"gold/{name}", build)
            if not has_unique(table, key):
                prev = self._prev(name)
                table = self._t(f"gold/{name}_rekeyed", lambda: give_unique_keys(table, key, natural, prev))
            self._dimensions[name] = table
        return self._dimensions[name]

    @property
    def dim_geography(self) -> DataFrame:
        return self._dimension("dim_geography", "geo_key", ["country"], lambda: star.dim_geography(
            self.transactions, self.high_risk_countries, self.watchlist, self._prev("dim_geography")))

    @property
    def dim_rule(self) -> DataFrame:
        return self._dimension("dim_rule", "rule_key", ["rule_id"],
                               lambda: star.dim_rule(self.raw("raw_rule"), self._prev("dim_rule")))

    @property
    def dim_watchlist(self) -> DataFrame:
        return self._dimension("dim_watchlist", "watchlist_key", ["entity_name_standardized", "country", "program"],
                               lambda: star.dim_watchlist(self.watchlist, self.dim_geography, self._prev("dim_watchlist")))

    @property
    def excluded_watchlist_entities(self) -> DataFrame:
        return self._t("audit/excluded_watchlist_entities",
                       lambda: star.excluded_watchlist_entities(self.watchlist, self.dim_geography, self.run_ts))

    @property
    def dim_customer(self) -> DataFrame:
        return self._dimension("dim_customer", "customer_key", ["customer_id", "effective_date"], lambda: star.dim_customer_scd2(
            self.customers, self.customer_base_risk, self.as_of, self._prev("dim_customer")))

    @property
    def dim_account(self) -> DataFrame:
        return self._dimension("dim_account", "account_key", ["account_id"],
                               lambda: star.dim_account(self.ranked_accounts, self.dim_customer, self._prev("dim_account")))

    @property
    def excluded_duplicate_accounts(self) -> DataFrame:
        return self._t("audit/excluded_duplicate_accounts",
                       lambda: star.excluded_duplicate_accounts(self.ranked_accounts, self.run_ts))

    @property
    def fact_transactions(self) -> DataFrame:
        return self._t("gold/fact_transactions", lambda: star.fact_transactions(
            self.transactions, self.dim_account, self.dim_geography, self.dim_date, self.structuring_hits,
            self.rapid_movement_hits, self._prev("fact_transactions")))

    @property
    def excluded_orphan_transactions(self) -> DataFrame:
        return self._t("audit/excluded_orphan_transactions",
                       lambda: star.excluded_orphan_transactions(self.transactions, self.dim_account, self.run_ts))

    @property
    def excluded_orphan_alerts(self) -> DataFrame:
        return self._t("audit/excluded_orphan_alerts",
                       lambda: star.excluded_orphan_alerts(self.alerts, self.dim_account, self.run_ts))

    @property
    def fact_alerts(self) -> DataFrame:
        return self._t("gold/fact_alerts", lambda: star.fact_alerts(
            self.alerts, self.dim_account, self.dim_rule, self.dim_date, self.transactions, self.dim_geography))

    @property
    def fact_customer_risk_snapshot(self) -> DataFrame:
        return self._t("gold/fact_customer_risk_snapshot", lambda: star.fact_customer_risk_snapshot(
            self.fact_alerts, self.dim_account, self.dim_customer, self._prev("fact_customer_risk_snapshot")))


    # --------------------------------------------------------------- audit
    @property
    def gate_bronze_to_silver(self) -> DataFrame:
        return self._t("audit/gate_bronze_to_silver", lambda: quality.gate_bronze_to_silver(
            self.raw("raw_customer"), self.raw("raw_account"), self.raw("raw_transactions"), self.raw("raw_watchlist"),
            self.raw("raw_rule"), self.customers, self.customer_entity_map, self.accounts, self.watchlist,
            self.high_risk_countries, self.transactions, self.run_ts))

    @property
    def gate_silver_to_gold(self) -> DataFrame:
        names = ["transactions", "accounts", "customers", "watchlist", "dim_date", "dim_geography", "dim_rule",
                 "dim_watchlist", "dim_customer", "dim_account", "fact_transactions", "fact_alerts",
                 "fact_customer_risk_snapshot", "alert_candidates", "alerts", "structuring_hits",
                 "rapid_movement_hits", "high_risk_country_hits", "ctr_hits", "excluded_watchlist_entities",
                 "excluded_duplicate_accounts", "excluded_orphan_transactions"]

        def build():
            tables = {n: getattr(self, n) for n in names}
            tables["raw_rule"] = self.raw("raw_rule")
            return quality.gate_silver_to_gold(tables, self.run_ts, self.as_of)
        return self._t("audit/gate_silver_to_gold", build)

    def append_to_audit_log(self, log_dir: str, gate: str) -> None:
        """Add this run's rows of `gate` to the shared append-only check log, once per run."""
        results = getattr(self, gate)
        run_name = self.store.root.rsplit("/", 1)[-1]
        log = TableStore(self.spark, f"{log_dir.rstrip('/')}/run={run_name}")
        log.table(f"gate={gate}", lambda: results)

    # ----------------------------------------------------------------- KPIs
    def kpi(self, name: str) -> DataFrame:
        """One KPI over this run's star schema (lazy; the star tables are built on first use)."""
        builders = {
            "alert_funnel": lambda: kpis.alert_funnel(self.fact_transactions, self.fact_alerts, self.dim_date),
            "sla_compliance": lambda: kpis.sla_compliance(self.fact_alerts, self.as_of),
            "disposition_breakdown": lambda: kpis.disposition_breakdown(self.fact_alerts, self.dim_rule),
            "rule_performance": lambda: kpis.rule_performance(self.fact_alerts, self.dim_rule),
            "structuring_detection_hit_rate": lambda: kpis.structuring_detection_hit_rate(self.fact_transactions),
            "geo_risk_summary": lambda: kpis.geo_risk_summary(self.fact_transactions, self.fact_alerts,
                                                              self.dim_geography),
            "geo_region_summary": lambda: kpis.geo_region_summary(self.kpi("geo_risk_summary")),
            "segment_concentration": lambda: kpis.segment_concentration(self.dim_customer, self.dim_account,
                                                                        self.fact_alerts),
            "new_account_alert_rate": lambda: kpis.new_account_alert_rate(self.dim_account, self.fact_alerts),
            "account_structuring_flag": lambda: kpis.account_structuring_flag(self.dim_account,
                                                                              self.fact_transactions),
            "alert_pep_flag": lambda: kpis.alert_pep_flag(self.fact_alerts, self.dim_account, self.dim_customer),
            "account_alert_rate": lambda: kpis.account_alert_rate(self.dim_account, self.fact_alerts),
            "disposition_mix": lambda: kpis.disposition_mix(self.alerts),
        }
        return builders[name]()

    def publish_views(self) -> DataFrame:
        return kpis.register_views(self.spark, {n: self.kpi(n) for n in kpis.KPI_VIEWS})

    def build_all(self, audit_log_dir: str | None = None) -> None:
        """Write every table of the run in dependency order; finished tables are skipped on resume."""
        for stage in STAGES:
            getattr(self, stage)
        if audit_log_dir:
            self.append_to_audit_log(audit_log_dir, "gate_bronze_to_silver")
            self.append_to_audit_log(audit_log_dir, "gate_silver_to_gold")
        self._add_to_history()

    def _add_to_history(self) -> None:
        """List this run as complete, once, so that the next one merges with it."""
        if complete_runs(self.spark, self.source_dir).where(F.col("run_dir") == self.store.root).isEmpty():
            self.spark.range(1).select(
                F.lit(self.store.root).alias("run_dir"), F.lit(self.source_dir).alias("source_dir"),
                F.lit(self.input_key).alias("input_key"),
                F.lit(self.as_of).alias("as_of"), F.current_timestamp().alias("finished_at"),
            ).write.mode("append").parquet(_history_path(self.spark, self.source_dir))


# Every stored table of a run, in an order where each one's inputs come first.
STAGES = (
    "customers_resolved", "customer_entity_map", "customers", "accounts", "watchlist", "high_risk_countries",
    "typed_transactions", "transactions", "gate_bronze_to_silver", "rule_params", "structuring_hits",
    "rapid_movement_hits", "high_risk_country_hits", "ctr_hits", "customer_base_risk", "ranked_accounts",
    "alert_candidates", "alerts", "dim_date", "dim_geography", "dim_rule", "dim_watchlist",
    "excluded_watchlist_entities", "dim_customer", "dim_account", "excluded_duplicate_accounts", "fact_transactions",
    "excluded_orphan_transactions", "excluded_orphan_alerts", "fact_alerts", "fact_customer_risk_snapshot",
    "gate_silver_to_gold",
)


_RUNS: dict[tuple, MonitoringRun] = {}


def monitoring_run(spark: SparkSession, source_dir: str) -> MonitoringRun:
    """The shared default run over `source_dir`, after the last complete one.

    It is as of the date that names the folder, or else of the monitoring date.
    """
    key, contents = (id(spark), source_dir.rstrip("/")), input_fingerprint(spark, source_dir)
    if key not in _RUNS or _RUNS[key].input_key != contents:
        _RUNS[key] = MonitoringRun(spark, source_dir, as_of=delivery_date(source_dir) or AS_OF,
                                   prev=previous_run(spark, source_dir, contents))
    return _RUNS[key]
