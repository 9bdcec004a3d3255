"""Jobs without a single fixed answer, checked against their stated guarantees."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidewatch.plans import jobs


def test_below_threshold_sample_size_and_membership(spark, small_dir):
    txns = jobs.build_silver_transactions(spark, small_dir)
    params = {r.rule_id: r for r in jobs.rule_params(spark, small_dir).collect()}
    sample = jobs.below_threshold_sample(spark, small_dir).collect()
    again = jobs.below_threshold_sample(spark, small_dir).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    for rule_id, p in params.items():
        if p.rule_type not in ("ctr_threshold", "high_risk_country"):
            continue
        cond = (F.col("amount_usd") >= p.min_amt * 9 / 10) & (F.col("amount_usd") < p.min_amt)
        if p.rule_type == "high_risk_country":
            cond = cond & F.col("is_high_risk_counterparty_country")
        population = {r.transaction_id for r in txns.where(cond).collect()}
        size = txns.where(cond).count()
        drawn = [r for r in sample if r.rule_id == rule_id]
        assert len(drawn) == math.ceil(size / 10)
        assert all(r.transaction_id in population for r in drawn)


def test_amount_quantiles_rank_error(spark, small_dir):
    txns = jobs.build_silver_transactions(spark, small_dir).where(F.col("amount_usd").isNotNull())
    groups = {}
    for r in txns.select("channel", "direction", "amount_usd").collect():
        groups.setdefault((r.channel, r.direction), []).append(r.amount_usd)
    for q in jobs.approx_amount_quantiles(spark, small_dir).collect():
        values = sorted(groups[(q.channel, q.direction)])
        n = len(values)
        assert q.txn_count == n
        for target, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            rank = target * n
            assert lo - 0.01 * n - 1 <= rank <= hi + 0.01 * n + 1


def test_heavy_hitters_are_the_top_counts(spark, small_dir):
    raw = jobs.streaming_transaction_dedup(spark, small_dir).sparkSession.read.parquet(f"{small_dir}/raw_transactions.parquet")
    counts = sorted(((r["count"], r.counterparty_id) for r in raw.where(
        F.col("counterparty_id").isNotNull() & ~F.col("counterparty_id").isin("", "N/A", "NULL"))
        .groupBy("counterparty_id").count().collect()), key=lambda x: (-x[0], x[1]))
    got = [(r.approx_count, r.counterparty_id, r.rank) for r in jobs.heavy_hitter_counterparties(spark, small_dir).collect()]
    assert sorted(got, key=lambda x: x[2]) == [(c, k, i + 1) for i, (c, k) in enumerate(counts[:100])]
