"""Release of transactions without identities, and restated transactions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewatch.operators.release import pseudonym, read_secret
from tidewatch.plans.jobs import anonymized_transaction_release
from tidewatch.plans.monitoring import monitoring_run
from tidewatch.sources.tables import FEED_COLUMNS

REFS = {"transaction_ref": "transaction_id", "account_ref": "account_id", "counterparty_ref": "counterparty_id"}


def secret_file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="secret-", dir="/tmp"), "secret.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_release_keeps_joins_and_hides_ids(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    one = secret_file("made-up-secret-of-the-test-number-1\n")
    release = anonymized_transaction_release(spark, source, one)
    silver = monitoring_run(spark, source).transactions
    assert release.count() == silver.count()
    for ref, original in REFS.items():
        sizes = [sorted(r[1] for r in t.groupBy(c).count().collect()) for t, c in ((release, ref), (silver, original))]
        assert sizes[0] == sizes[1]
        assert release.where(F.col(ref).isNull()).count() == silver.where(F.col(original).isNull()).count()
    text = " ".join(release.select(F.to_json(F.struct("*"))).toPandas().iloc[:, 0])
    assert not any(mark in text for mark in ("TXN0", "ACC0", "CUST0", "CP0"))
    refs = {r[0] for r in release.select("account_ref").distinct().collect()}
    again = anonymized_transaction_release(spark, source, one)
    other = anonymized_transaction_release(spark, source, secret_file("made-up-secret-of-the-test-number-2"))
    assert refs == {r[0] for r in again.select("account_ref").distinct().collect()}
    assert refs.isdisjoint(r[0] for r in other.select("account_ref").distinct().collect())


def test_release_takes_little_more_room_than_its_refs(spark):
    ids = spark.range(20000).select(F.concat(F.lit("T"), "id").alias("id"), F.lit("made-up-secret-of-the-test-number-1").alias("_secret"))
    refs = ids.select(pseudonym(F.col("id")).alias("ref"))
    assert refs.distinct().count() == 20000
    assert refs.agg(F.max(F.length("ref"))).first()[0] <= 32


def test_secret_is_not_in_plans_and_must_be_long(spark):
    plan = read_secret(spark, secret_file("made-up-secret-of-the-test-number-1"))._jdf.queryExecution().toString()
    assert "made-up" not in plan
    with pytest.raises(Exception, match="at least 32"):
        read_secret(spark, secret_file("short")).collect()
    with pytest.raises(Exception, match="at least 32"):
        read_secret(spark, secret_file("")).collect()


def feed(spark, *rows):
    """Made-up transactions: (transaction_id, amount, load_timestamp, time)."""
    made = [tuple(dict(transaction_id=i, account_id="A", amount=a, load_timestamp=loaded, transaction_timestamp=t).get(c)
                  for c in FEED_COLUMNS["raw_transactions"]) for i, a, loaded, t in rows]
    return spark.createDataFrame(made, ", ".join(f"{c} string" for c in FEED_COLUMNS["raw_transactions"]))
