"""Merges for tables kept across runs (Parquet has no MERGE or UPDATE).

Each function returns the next version of a table from the previous version
and this run's rows; the caller writes it to a new location. Keys compare
NULL-safely, so a NULL natural key is held once instead of piling up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.keys import surrogate_key
from tidewatch.sources.storage import materialize


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key occurs twice, as a merge with ambiguous sources would."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: several source rows share key {dup[0].asDict()}")


def insert_missing(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target plus the source rows whose key it does not hold yet."""
    if target is None:
        return source
    missing = source.join(target.select(*keys), _key_match(source, target.select(*keys), keys), "left_anti")
    return target.unionByName(missing.select(*target.columns))


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Matched target rows take `update_cols` from the source; unmatched source rows are inserted.

    Columns are chosen by a match marker rather than `coalesce`, so a NULL in
    the source overwrites. Nothing is deleted.
    """
    assert_unique(source, keys, "upsert")
    if target is None:
        return source
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_cols]).withColumn("_matched", F.lit(True))
    t = target.alias("t")
    joined = t.join(src, _key_match(target, src, keys), "left")
    updated = joined.select(*[
        F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        if c in update_cols else F.col(f"t.{c}").alias(c)
        for c in target.columns
    ])
    new_rows = source.join(target.select(*keys), _key_match(source, target.select(*keys), keys), "left_anti")
    return updated.unionByName(new_rows.select(*target.columns))


def update_where(target: DataFrame, matches: DataFrame, keys: list[str], values: dict) -> DataFrame:
    """Set columns on target rows whose key appears in `matches`; other rows are unchanged."""
    m = matches.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = target.alias("t").join(m, _key_match(target, m, keys), "left")
    cols = [
        F.when(F.col("_hit"), values[c]).otherwise(F.col(f"t.{c}")).alias(c) if c in values else F.col(f"t.{c}").alias(c)
        for c in target.columns
    ]
    return joined.select(*cols)


def has_unique(df: DataFrame, key: str) -> bool:
    """Whether no value of a column occurs twice."""
    return df.groupBy(key).count().where(F.col("count") > 1).isEmpty()


def give_unique_keys(table: DataFrame, key: str, natural: list[str], prev: DataFrame | None) -> DataFrame:
    """The same rows, each with a surrogate key of its own.

    Of rows that share a key, the one that `prev` holds under it keeps it, else
    the first by natural key. The others get keys hashed with the number of
    the attempt, until none is given twice; the written table keeps them for
    later runs. Rows that repeat a natural key count as different rows.
    """
    held = (prev if prev is not None else table.limit(0)).select(
        F.col(key).alias("_key"), *(F.col(c).alias(f"_{c}") for c in natural), F.lit(True).alias("_held")).distinct()
    same = reduce(lambda a, b: a & b, [table[c].eqNullSafe(held[f"_{c}"]) for c in natural], table[key] == held["_key"])
    rows = table.join(held, same, "left").select(*table.columns, F.coalesce("_held", F.lit(False)).alias("_held"))
    rows = rows.withColumn("_attempt", F.lit(0))
    in_turn = Window.partitionBy(key).orderBy(F.desc("_held"), "_attempt", *natural)
    while True:
        rows = materialize(rows.withColumn("_turn", F.row_number().over(in_turn)), "keys")
        if rows.where("_turn > 1").isEmpty():
            return rows.select(*table.columns)
        again = (F.col("_turn") > 1) & ~F.col("_held")
        attempt = F.col("_attempt") + F.when(again, F.col("_turn") - 1).otherwise(0)
        rows = rows.withColumn("_attempt", attempt).withColumn(
            key, F.when(again, surrogate_key(*natural, "_attempt")).otherwise(F.col(key))).drop("_turn")
