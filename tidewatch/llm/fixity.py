"""Fixity audit of archive replicas with Merkle trees.

The leaves of an archive's tree are the digests of its records. An inner node
is the digest of an offset range: of the digests below it, in order of offset.
Ranges have fixed widths, so both replicas cut an archive at the same places,
and a range holds a bounded number of children however large the archive is.
Replicas with equal roots are equal; otherwise only ranges that differ are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.storage import materialize

# The lowest ranges are 64 KiB wide; each level above joins 64 of them.
LOWEST_BITS = 16
LEVEL_BITS = 6


def _digest_of_children(at: str) -> Column:
    children = F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), "digest")))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])), ","), 256)


def build_trees(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all replicas, from records to roots, as (replica, archive, at, digest).

    `records` has replica, archive, offset and payload. `at` is the offset, and
    above the records the number of the range. Each level is written once.
    """
    digest = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("none"))
    single = records.select("replica", "archive", F.col("offset").cast("long").alias("at"), digest.alias("digest"))
    # records that share an offset count as one, whatever their order
    levels = [materialize(single.groupBy("replica", "archive", "at").agg(
        F.array_join(F.sort_array(F.collect_set("digest")), ",").alias("digest")), "fixity-records")]
    top = levels[0].agg(F.max("at")).first()[0] or 0
    bits = LOWEST_BITS
    while True:
        shift = LOWEST_BITS if len(levels) == 1 else LEVEL_BITS
        below = levels[-1].withColumn("range", F.shiftright("at", shift))
        levels.append(materialize(below.groupBy("replica", "archive", "range").agg(
            _digest_of_children("at").alias("digest")).withColumnRenamed("range", "at"), "fixity-ranges"))
        if top >> bits == 0:
            return levels
        bits += LEVEL_BITS


def _differing(nodes: DataFrame) -> DataFrame:
    by_side = {side: F.max(F.when(F.col("replica") == side, F.col("digest"))) for side in (0, 1)}
    return nodes.groupBy("archive", "at").agg(by_side[0].alias("expected"), by_side[1].alias("found")).where(
        ~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of `replica` that differ from `original`: archive, offset, status, expected and found digest.

    Both have archive, offset and payload (text or bytes). status is changed,
    missing or extra. Repeated rows count once; different payloads at one offset
    are compared together. Null archives, offsets and payloads are compared like
    any other value. Equal replicas, empty ones too, give no rows.
    """
    columns = ["archive", "offset", "payload"]
    levels = build_trees(original.select(F.lit(0).alias("replica"), *columns).unionByName(
        replica.select(F.lit(1).alias("replica"), *columns)))
    found = materialize(_differing(levels[-1]), "fixity-mismatches")
    for number in range(len(levels) - 2, -1, -1):
        parent = F.shiftright("at", LOWEST_BITS if number == 0 else LEVEL_BITS)
        wrong = found.select(F.col("archive").alias("_archive"), F.col("at").alias("_range"))
        below = levels[number].withColumn("_parent", parent)
        inside = below.join(wrong, F.col("archive").eqNullSafe(F.col("_archive")) & F.col("_parent").eqNullSafe(F.col("_range")),
                            "left_semi")
        found = materialize(_differing(inside), "fixity-mismatches")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return found.select("archive", F.col("at").alias("offset"), status.alias("status"), "expected", "found")
