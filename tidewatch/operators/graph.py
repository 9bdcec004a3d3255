"""Graph jobs on DataFrames: entity linking, counterparty networks and risk propagation.

Graphs are kept as edge lists. Groups of equivalent records are linked to
their smallest member (a star), never pairwise, and account-to-account links
through shared counterparties are never materialized: every step works on the
account-counterparty edges, whose size is bounded by the transactions.
Iterations write their state as Parquet into the shared checkpoint folder, so the lineage stays short and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.parsing import parse_date
from tidewatch.operators.cleanse import name_key
from tidewatch.sources.storage import materialize

HUB_ACCOUNT_LIMIT = 50
DAMPING = 0.85
# Power-iteration steps composed into one written stage.
STEPS_PER_STAGE = 4


def _checkpointed(df: DataFrame, label: str = "graph") -> DataFrame:
    """Write an iteration's state to the shared checkpoint folder, cutting its lineage and plan."""
    return materialize(df, label)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node ID reachable from the node.

    Min-label propagation with pointer jumping: each round takes the smallest
    label among a node and its neighbours, then replaces each label by its
    own label's label, until no label changes. Busy labels (a giant
    component) are handled by adaptive skew-join splitting.
    """
    both = edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("src").alias("nbr"))).distinct()
    both = _checkpointed(both, "edges")
    labels = _checkpointed(nodes.select("node", F.col("node").alias("label")).distinct(), "labels")
    while True:
        offered = both.join(labels.withColumnRenamed("node", "nbr"), "nbr").select("node", "label")
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.alias("a").join(spread.select(F.col("node").alias("_l"), F.col("label").alias("_ll")),
                                     F.col("a.label") == F.col("_l"), "left")
        new = hop.select("node", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
        new = _checkpointed(new)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def customer_link_components(raw_customer: DataFrame) -> DataFrame:
    """Customer IDs linked by a shared ID number or by name key and birth date, transitively."""
    rows = raw_customer.select(
        "customer_id",
        F.regexp_replace(F.trim("ssn_id_number"), r"[-\s]", "").alias("_id_number"),
        name_key(F.col("full_name")).alias("_name"),
        parse_date(F.col("dob"), us_layout=True).alias("_dob"),
    )
    nodes = rows.select(F.col("customer_id").alias("node")).distinct()
    by_id = rows.where(F.col("_id_number").isNotNull() & (F.col("_id_number") != "")).select(
        "customer_id", F.concat(F.lit("id:"), F.col("_id_number")).alias("_group"))
    by_name = rows.where(F.col("_name").isNotNull() & F.col("_dob").isNotNull()).select(
        "customer_id", F.concat(F.lit("nd:"), F.col("_name"), F.lit("|"), F.col("_dob").cast("string")).alias("_group"))
    members = by_id.unionByName(by_name)
    heads = members.groupBy("_group").agg(F.min("customer_id").alias("_head"))
    edges = members.join(heads, "_group").where(F.col("customer_id") != F.col("_head")).select(
        F.col("customer_id").alias("src"), F.col("_head").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")


def account_counterparty_edges(raw_txns: DataFrame, hub_limit: int = HUB_ACCOUNT_LIMIT) -> DataFrame:
    """Distinct (account, counterparty) pairs, without counterparties used by more than `hub_limit` accounts."""
    pairs = raw_txns.where(F.col("account_id").isNotNull() & F.col("counterparty_id").isNotNull()).select(
        "account_id", "counterparty_id").distinct()
    reach = pairs.groupBy("counterparty_id").agg(F.count(F.lit(1)).alias("_accounts"))
    return pairs.join(reach.where(F.col("_accounts") <= hub_limit), "counterparty_id", "left_semi")


def counterparty_account_network(raw_txns: DataFrame, hub_limit: int = HUB_ACCOUNT_LIMIT) -> DataFrame:
    """Accounts connected through shared non-hub counterparties, grouped into networks."""
    edges = account_counterparty_edges(raw_txns, hub_limit).select(
        F.concat(F.lit("A|"), F.col("account_id")).alias("src"),
        F.concat(F.lit("C|"), F.col("counterparty_id")).alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    comp = connected_components(nodes, edges)
    is_account = F.col("node").startswith("A|")
    sizes = comp.groupBy("component").agg(
        F.min(F.when(is_account, F.substring("node", 3, 1 << 20))).alias("network_id"),
        F.count_if(is_account).alias("network_accounts"),
        F.count_if(~is_account).alias("network_counterparties"),
    )
    return comp.where(is_account).join(sizes, "component").select(
        F.substring("node", 3, 1 << 20).alias("account_id"), "network_id", "network_accounts",
        "network_counterparties")


def risk_propagation_scores(raw_txns: DataFrame, sar_accounts: DataFrame, hub_limit: int = HUB_ACCOUNT_LIMIT,
                            damping: float = DAMPING, tolerance: float = 1e-9) -> DataFrame:
    """Personalized PageRank of known SAR accounts over accounts sharing counterparties.

    Fixed point of r = (1 - d) s + d P r, where P spreads an account's score
    over its links in proportion to w(a, b), the number of non-hub
    counterparties they share. Since w(a, b) sums over shared counterparties c,
    each step needs only the account-counterparty edges: x(a) = r(a) / W(a),
    S(c) = sum of x over c's accounts, and account b receives the sum over its
    counterparties of S(c) - x(b).

    Chebyshev's method weights each step with the scores two steps before. As
    links are symmetric, this takes about a quarter of the plain steps. It stops
    when the largest change of a step is below `tolerance`; the scores are then
    right to the 8 decimals that they are rounded to.
    """
    edges = _checkpointed(account_counterparty_edges(raw_txns, hub_limit), "edges")
    seeds = sar_accounts.select("account_id").distinct().withColumn("_seed", F.lit(1.0))
    n_seeds = max(seeds.count(), 1)
    links = edges.groupBy("counterparty_id").agg((F.count(F.lit(1)) - 1).alias("_others"))
    accounts = edges.join(links, "counterparty_id").groupBy("account_id").agg(
        F.sum("_others").alias("_w"), F.count(F.lit(1)).alias("_n"))
    accounts = _checkpointed(accounts.join(seeds, "account_id", "left").select(
        "account_id", "_w", "_n", (F.coalesce("_seed", F.lit(0.0)) / n_seeds).alias("_s")), "accounts")
    total = accounts.agg(F.sum("_w")).first()[0] or 1

    def step(rank: DataFrame, weight: float) -> DataFrame:
        x = rank.withColumn("_x", F.when(F.col("_w") > 0, F.col("r") / F.col("_w")).otherwise(0.0))
        sums = edges.join(x.select("account_id", "_x"), "account_id").groupBy("counterparty_id").agg(F.sum("_x").alias("_sum"))
        inflow = edges.join(sums, "counterparty_id").groupBy("account_id").agg(F.sum("_sum").alias("_in"))
        new = (1 - damping) * F.col("_s") + damping * (F.col("_in") - F.col("_n") * F.col("_x"))
        return x.join(inflow, "account_id").select(
            "account_id", "_w", "_n", "_s", F.col("r").alias("_before"),
            (weight * new + (1 - weight) * F.col("_before")).alias("r"))

    rank = accounts.withColumns({"r": F.col("_w") / F.lit(float(total)), "_before": F.lit(0.0)})
    weight = 1.0
    while True:
        for _ in range(STEPS_PER_STAGE):
            rank = step(rank, weight)
            weight = 1 / (1 - damping**2 * (weight / 4 if weight > 1 else 0.5))
        rank = _checkpointed(rank, "rank")
        change = rank.agg(F.max(F.abs(F.col("r") - F.col("_before")))).first()[0]
        if change is None or change < tolerance:
            return rank.select("account_id", F.round("r", 8).alias("network_risk"))
