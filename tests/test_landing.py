"""Landing CSV feed files: null tokens, quarantine of malformed records, loading each file once."""

from __future__ import annotations

import os
import tempfile

from tidewatch.sources.feeds import read_feed
from tidewatch.streaming.landing import QUARANTINE_SCHEMA, land_feed, read_landed


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_landing_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    landing = os.path.join(root, "in")
    os.makedirs(landing)
    # Made-up rule rows for the test; the second file repeats one row and has a malformed record.
    write(os.path.join(landing, "raw_rule_1.csv"),
          'rule_id,rule_name,rule_type,threshold_params,effective_date\n'
          'R1,Big cash,ctr_threshold,"{""min_amt"":10000}",N/A\n'
          'R2, padded ,structuring,"{""min_amt"":1}",\n')
    out = dict(bronze_dir=os.path.join(root, "bronze"), quarantine_dir=os.path.join(root, "quarantine"),
               checkpoint_dir=os.path.join(root, "checkpoint"))
    first = land_feed(spark, landing, "raw_rule", file_format="csv", **out).collect()
    assert sorted((r.rule_id, r.rule_name, r.threshold_params, r.effective_date) for r in first) == [
        ("R1", "Big cash", '{"min_amt":10000}', None), ("R2", " padded ", '{"min_amt":1}', None)]
    write(os.path.join(landing, "raw_rule_2.csv"),
          'rule_name,rule_id,rule_type,threshold_params,effective_date\n'
          'Big cash,R1,ctr_threshold,"{""min_amt"":10000}",N/A\n'
          'short row,R3\n')
    second = land_feed(spark, landing, "raw_rule", file_format="csv", **out)
    again = land_feed(spark, landing, "raw_rule", file_format="csv", **out)
    assert second.count() == 3 and again.count() == 3
    assert sorted(r.rule_id for r in again.collect()) == ["R1", "R1", "R2"]
    assert read_landed(spark, out["quarantine_dir"], QUARANTINE_SCHEMA).count() == 1


def test_batch_csv_binds_by_header_name(spark):
    from tidewatch.sources.feeds import load_rules, read_raw_feed, split_malformed

    root = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    path = os.path.join(root, "raw_rule.csv")
    # Made-up rule rows with the columns in a different order and one long record.
    write(path, 'rule_type,rule_id,threshold_params,rule_name,effective_date\n'
                'ctr_threshold,R1,"{""min_amt"":10000}",Big cash,NULL\n'
                'structuring,R2,"{""min_amt"":1}",x,2025-01-01,extra\n')
    rows = load_rules(spark, path).collect()
    assert [tuple(r) for r in rows] == [("R1", "Big cash", "ctr_threshold", '{"min_amt":10000}', None)]
    good, bad = split_malformed(read_raw_feed(spark, path))
    assert good.count() == 1 and bad.count() == 1


def test_folder_feeds_and_old_files_land(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = dict(bronze_dir=f"{root}/bronze", quarantine_dir=f"{root}/quarantine", checkpoint_dir=f"{root}/checkpoint")
    schema = "rule_id string, rule_name string, rule_type string, threshold_params string, effective_date string"
    # Made-up rules, stored as Spark stores any table: a folder of part files.
    rules = spark.createDataFrame([(f"R{i}", "n", "ctr_threshold", "{}", "N/A") for i in range(6)], schema)
    rules.repartition(3).write.parquet(f"{root}/in/raw_rule.parquet")
    assert land_feed(spark, f"{root}/in", "raw_rule", **out).count() == 6
    late = f"{root}/in/raw_rule_late.parquet"
    spark.createDataFrame([("R9", "n", "ctr_threshold", "{}", "")], schema).coalesce(1).write.parquet(late)
    for name in os.listdir(late):
        os.utime(os.path.join(late, name), (1_600_000_000, 1_600_000_000))
    assert land_feed(spark, f"{root}/in", "raw_rule", **out).count() == 7
    assert land_feed(spark, f"{root}/in", "raw_rule", **out).count() == 7


def test_quoted_line_break_stays_in_its_value(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="feed-", dir="/tmp"), "rules.csv")
    write(path, 'rule_id,rule_name\nR1,"two\nlines"\nR2,one\n')  # made up for the test
    rows = read_feed(spark, path, ["rule_id", "rule_name"]).collect()
    assert sorted((r.rule_id, r.rule_name) for r in rows) == [("R1", "two\nlines"), ("R2", "one")]
