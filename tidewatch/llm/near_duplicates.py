"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard checks.

A document is its set of distinct word shingles. Two random permutations make
its whole signature: the first scatters the shingles over `UNIVERSE` places,
the second ranks the places, and coordinate k is the smallest rank met after
shifting the second permutation k places around. The ranks that one shingle
adds to all coordinates therefore lie side by side in one table.

Work grows with the number of documents, not with the pairs in a group:

1. documents with equal sets collapse into one node before anything is compared;
2. in each band bucket every node is compared with one hub of that bucket only,
   and the links found are joined into components;
3. only nodes of one bucket that are still in different components are compared
   with one another, in place: cheap bounds on set size and signature distance
   come first, then the full sets, and nothing but links leaves the bucket.

Every link is confirmed on the full sets. A link can only be missed if its two
nodes share no band, the chance of which is below `MISS_CHANCE` at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import NOT_SPACE, TextRun, mix, sequence_keys, text_runs, windows
from tidewatch.operators.graph import connected_components
from tidewatch.sources.storage import materialize

UNIVERSE_BITS = 20
COORDINATES = 252
MISS_CHANCE = 1e-5
SKETCH_SIGMAS = 5
# Hubs of a large group are spread over so many nodes, at least, that no task compares all with one.
HUB_ORDERS = 4


def rows_per_band(percent: int) -> int:
    """Most coordinates per band that keep the chance of missing a pair at the threshold below MISS_CHANCE."""
    t = percent / 100
    return max(r for r in range(1, 13) if r == 1 or (1 - t**r) ** (COORDINATES // r) <= MISS_CHANCE)


@lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row p holds the ranks that a shingle at place p gives to all coordinates."""
    ranks = np.random.default_rng(7).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a set of shingle keys."""
    places = (mix(shingles) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    ranks = _shifted_ranks()
    least = np.full(COORDINATES, 1 << UNIVERSE_BITS, np.uint32)
    for i in range(0, len(places), 4096):
        np.minimum(least, ranks[places[i : i + 4096]].min(axis=0), out=least)
    return least


def shingle_sets(run: TextRun, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle keys of each text; a text of fewer words is one shingle, one without words has none."""
    start, end, first = run.spans(NOT_SPACE)
    words = run.keys(start, end, lower=True)
    keys, at = windows(words, first, size)
    edge = np.searchsorted(at, first)
    whole = sequence_keys(words, first[:-1], first[1:])
    for i in range(len(run)):
        if 0 < first[i + 1] - first[i] < size:
            yield whole[i : i + 1]
        else:
            yield np.unique(keys[edge[i] : edge[i + 1]])


def _node_key(shingles: np.ndarray) -> bytes:
    """Key of 128 bits that equal sets share."""
    return np.array([shingles.sum(), mix(shingles ^ np.uint64(len(shingles))).sum()], np.uint64).tobytes()


def _signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _describe(size: int, band_rows: int):
    """Arrow function: each document's set size, node key, band keys and one-bit sketch."""
    bands = COORDINATES // band_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            sizes, nodes, keys, sketches = [], [], [], []
            for _, texts in text_runs(batch["_text"]):
                for shingles in shingle_sets(texts, size):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        nodes.append(None)
                        keys.append(None)
                        sketches.append(None)
                        continue
                    nodes.append(_node_key(shingles))
                    ranks = signature(shingles)
                    key = np.arange(bands, dtype=np.uint64)
                    for column in ranks[: bands * band_rows].reshape(bands, band_rows).T:
                        key = mix(key * np.uint64(31) + column)
                    keys.append(_signed(key))
                    bits = np.zeros(256, np.uint8)
                    bits[:COORDINATES] = ranks & 1
                    sketches.append(np.packbits(bits).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["_id", "n_shingles", "node", "bands", "sketch"])

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            sets = [s for _, texts in text_runs(batch["_text"]) for s in shingle_sets(texts, size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node_key(s) for s in sets], pa.binary()),
                 pa.array([_signed(s) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return run


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose 64-bit hash `key` is in `wanted`, and few others: a bit table of fixed size, so that no row is shuffled."""
    word, bit = F.shiftrightunsigned(key, 46), F.shiftrightunsigned(key, 40).bitwiseAND(F.lit(63)).cast("int")
    table = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(table), "_word").where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def _alike(a: str, b: str, total: Column, percent: int) -> Column:
    """Whether 100 * intersection >= `percent` * union, for two sets of `total` shingles; the intersection is made once."""
    return (100 + percent) * F.size(F.array_intersect(a, b)).cast("long") >= percent * total.cast("long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) whose full sets reach the threshold."""
    a = sets.select(F.col("node").alias("src"), F.col("shingles").alias("_a"))
    b = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("_b"))
    return pairs.join(a, "src").join(b, "dst").where(
        _alike("_a", "_b", F.size("_a") + F.size("_b"), percent)).select("src", "dst")


def _spanning(links: DataFrame) -> DataFrame:
    """Fewer links (src, dst) with the same components as the confirmed links (src, hub).

    A copy in a large group is linked to a hub in each of its bands. It keeps
    the link to the smallest one, which is linked with the others once for the
    whole group. The hubs of a node are at most as many as the bands.
    """
    hubs = links.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("hubs"))
    first = F.col("hubs")[0]
    kept = F.array_append(F.transform(F.slice("hubs", 2, COORDINATES), lambda hub: F.struct(first.alias("src"), hub.alias("dst"))),
                          F.struct(F.col("src"), first.alias("dst")))
    return hubs.select(F.explode(kept).alias("link")).select("link.src", "link.dst").distinct()


def _may_link(percent: int) -> Column:
    """Whether cheap bounds allow a link between rows `a` and `b` of one bucket that are in different components."""
    same_bit = (1 + percent / 100) / 2
    slack = SKETCH_SIGMAS * math.sqrt(COORDINATES * same_bit * (1 - same_bit))
    most_bits = int(COORDINATES * (1 - same_bit) + slack) + 1
    apart = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(4))
    shared = F.zip_with("a.bands", "b.bands", lambda x, y: x == y)
    return (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
        & (apart <= most_bits)
        & (F.array_position(shared, True) == F.col("a.band") + 1)  # only in the first band that the two share
    )


def _with_partner(rows: DataFrame, percent: int) -> DataFrame:
    """The rows of buckets that another row of their bucket may be linked with."""
    return rows.alias("a").join(rows.alias("b"), _may_link(percent), "left_semi")


def _links_between(members: DataFrame, nodes: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """One link for each two components that nodes sharing a band connect.

    A node is in many buckets, but its full set goes only to those where it has a partner to be compared with.
    """
    labelled = members.join(components, "node", "left").select(
        "key", "band", "node", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where(
        F.col("_low") != F.col("_high")).select("key")
    placed = labelled.join(mixed, "key", "left_semi").join(nodes.select("node", "n_shingles", "bands", "sketch"), "node")
    rows = _with_partner(placed, percent).join(sets, "node")
    a, b = rows.alias("a"), rows.alias("b")
    linked = _may_link(percent) & (F.col("a.node") < F.col("b.node")) & _alike(
        "a.shingles", "b.shingles", F.col("a.n_shingles") + F.col("b.n_shingles"), percent)
    return a.join(b, linked).groupBy(
        F.least("a.component", "b.component").alias("_low"), F.greatest("a.component", "b.component").alias("_high")).agg(
        F.min(F.struct(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))).alias("link")).select("link.src", "link.dst")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                          shingle_words: int = 5) -> DataFrame:
    """Group documents linked, directly or through others, by near-equal sets of word shingles.

    Words are spans without white space, A-Z in lower case. Two documents are
    linked if 100 * intersection >= `percent` * union of their shingle sets.
    Returns one row per input row: `id_col`, n_shingles, component_id (smallest
    ID of the group) and kept (true for that document). Texts that are null or
    without words are linked with nothing. Rows with a null ID, too, stand
    alone and are kept, with a null component_id. Rows that repeat an ID are
    grouped by their own texts.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    band_rows = rows_per_band(percent)
    found = materialize(rows.mapInArrow(
        _describe(shingle_words, band_rows),
        f"_id {id_type}, n_shingles long, node binary, bands array<long>, sketch array<long>"), "signatures")
    placed = found.where(F.col("_id").isNotNull() & F.col("node").isNotNull())
    nodes = materialize(placed.groupBy("node").agg(
        F.min("_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "nodes")

    in_bands = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    # bands that order their nodes alike mostly share a node's hub, so that fewer full sets are moved to be compared
    order = F.xxhash64("node", F.col("band") % HUB_ORDERS)
    hubs = in_bands.groupBy("key").agg(
        F.min(F.struct(order.alias("order"), "node")).alias("hub"),
        F.count(F.lit(1)).alias("members")).where("members > 1").select("key", F.col("hub.node").alias("hub"))
    members = materialize(in_bands.join(hubs, "key"), "buckets")
    compared = members.select(F.col("node").alias("_node")).distinct()
    one_each = nodes.join(compared, F.col("node") == F.col("_node"), "left_semi").select(
        F.col("first_id").alias("_id"), F.xxhash64("first_id").alias("_hash"))
    texts = likely_among(rows.withColumn("_hash", F.xxhash64("_id")), one_each, "_hash").join(
        one_each.select("_id").hint("shuffle_hash"), "_id", "left_semi").select("_text")
    sets = materialize(texts.mapInArrow(_full_sets(shingle_words), "node binary, shingles array<long>").dropDuplicates(
        ["node"]), "shingle-sets")

    links = materialize(_spanning(_confirmed(members.where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("src"), F.col("hub").alias("dst")).distinct(), sets, percent)), "links")
    components = _components(links)
    more = materialize(_links_between(members, nodes, sets, components, percent), "more-links")
    if not more.isEmpty():
        components = _components(links.unionByName(more))

    groups = nodes.select("node", "first_id").join(components, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = groups.join(least, "component").select("node", "component_id")
    grouped = placed.select("_id", "n_shingles", "node").join(by_node, "node").select("_id", "n_shingles", "component_id")
    alone = found.where(F.col("_id").isNull() | F.col("node").isNull()).select(
        "_id", "n_shingles", F.col("_id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("_id").alias(id_col), "n_shingles", "component_id",
        F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    return connected_components(ends, links)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                         shingle_words: int = 5) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest ID, with all its columns.

    Repeated rows are copies, too. Of rows without an ID, one for each group without a numbered row stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(key.alias("_key"), F.col(text_col).alias("_text"))
    kept = near_duplicate_groups(keyed, "_key", "_text", percent, shingle_words).where("kept").select("_key").distinct()
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
