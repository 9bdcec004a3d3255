"""Backfilling a bronze table from many deliveries, each a file or a folder of files.

A ledger keeps the content of every delivery that was landed, as a digest of its
rows. A delivery offered again, under another name or cut into other files, is
thus known and lands no second time. Deliveries land in batches: a batch is
first entered in the ledger and then written to bronze, each by one write that
counts only when complete, so a stopped backfill goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.keys import NULL_MARKER
from tidewatch.functions.parsing import null_tokens, parse_amount
from tidewatch.operators.analytics import parse_load_timestamp
from tidewatch.sources.storage import TableStore, absolute_path, list_dir
from tidewatch.sources.tables import FEED_COLUMNS
from tidewatch.streaming.landing import feed_schema, read_landed

# `files` tells a delivery whose files are as they were, so that it need not be read again.
LEDGER_COLUMNS = "delivery string, files string, digest string, row_count long, is_new boolean"


def _delivery(spark: SparkSession, landing_dir: str):
    """The entry of `landing_dir` that a row's file is or lies in."""
    depth = absolute_path(spark, landing_dir).rstrip("/").count("/") + 1
    place = F.split(F.parse_url("_metadata.file_path", F.lit("PATH")), "/")[depth]
    return F.url_decode(F.replace(place, F.lit("+"), F.lit("%2B"))).alias("delivery")


def _offered(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each delivery and a digest of its files' names, lengths and times; no file is opened for it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_dir)
    return files.select(_delivery(spark, landing_dir), F.struct("path", "length", "modificationTime").alias("file")).groupBy(
        "delivery").agg(F.md5(F.to_json(F.sort_array(F.collect_list("file")))).alias("files"))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, f"{root}/ledger", spark.createDataFrame([], LEDGER_COLUMNS).schema)


def _rows(spark: SparkSession, landing_dir: str, feed: str, deliveries: list[str]) -> DataFrame:
    """The deliveries' rows, bound by name, with the delivery that each row came in."""
    paths = [f"{landing_dir.rstrip('/')}/{name}" for name in deliveries]
    return spark.read.schema(feed_schema(feed)).parquet(*paths).select(
        _delivery(spark, landing_dir), *FEED_COLUMNS[feed])


def _digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Row count and digest of each delivery: two sums of row hashes, whatever the order and the files of its rows."""
    content = F.array(*(F.coalesce(c, F.lit(NULL_MARKER)) for c in columns))  # a hash passes over NULLs
    sums = [F.sum(F.xxhash64(F.lit(seed), content).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy("delivery").agg(
        F.concat_ws(":", F.count(F.lit(1)), *sums).alias("digest"), F.count(F.lit(1)).alias("row_count"))


def _entries(spark: SparkSession, landing_dir: str, feed: str, root: str, offered: dict[str, str]) -> DataFrame:
    """Ledger entries of offered deliveries; of those with equal rows only the first is new."""
    found = _digests(_rows(spark, landing_dir, feed, list(offered)), FEED_COLUMNS[feed])
    listed = spark.createDataFrame(list(offered.items()), "delivery string, files string").join(found, "delivery", "left")
    landed = _ledger(spark, root).where("is_new").select("digest", F.lit(True).alias("_landed"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("delivery")) == 1
    return listed.join(landed, "digest", "left").select(
        "delivery", "files", "digest", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        (F.col("digest").isNotNull() & F.col("_landed").isNull() & first).alias("is_new"))


def land_deliveries(spark: SparkSession, landing_dir: str, feed: str, root: str, per_batch: int = 200) -> Iterator[str]:
    """Land every delivery in `landing_dir` whose rows have not been landed; yield the name of each table once written.

    Each entry of the folder is one delivery of Parquet files. Ledger and bronze
    table are kept under `root`. The work is done while the names are read: a
    caller that stops early, or a job that dies, leaves the rest to the next call.
    Names that start with '_' or '.' are not deliveries. One without rows is entered but lands nothing.
    """
    ledger, bronze = TableStore(spark, f"{root}/ledger"), TableStore(spark, f"{root}/bronze")

    def write_bronze(batch: str) -> str:
        entries = spark.read.parquet(ledger.location(batch))
        new = [e["delivery"] for e in entries.where("is_new").select("delivery").collect()]
        if new:
            bronze.table(batch, lambda: _rows(spark, landing_dir, feed, new).select(
                *(null_tokens(F.col(c)).alias(c) for c in FEED_COLUMNS[feed])))
        else:
            bronze.table(batch, lambda: spark.createDataFrame([], feed_schema(feed)))
        return f"bronze/{batch}"

    entered = sorted(name for name, _, _ in list_dir(spark, ledger.root) if ledger.location(name))
    for batch in entered:
        if bronze.location(batch) is None:
            yield write_bronze(batch)
    known = _ledger(spark, root).select("delivery", "files")
    offered = _offered(spark, landing_dir).join(known, ["delivery", "files"], "left_anti").orderBy("delivery").collect()
    for start in range(0, len(offered), per_batch):
        batch = f"batch={len(entered) + start // per_batch:09d}"
        group = dict(offered[start:start + per_batch])
        ledger.table(batch, lambda group=group: _entries(spark, landing_dir, feed, root, group))
        yield f"ledger/{batch}"
        yield write_bronze(batch)


def backfilled(spark: SparkSession, feed: str, root: str) -> DataFrame:
    """The bronze table of all deliveries landed under `root` so far."""
    return read_landed(spark, f"{root}/bronze", feed_schema(feed))


def reconcile_loads(delivered: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows and amounts of each load date as delivered and as landed, from raw transactions and their bronze table.

    Unreadable amounts add nothing. Rows without a readable load time share one row with a NULL date.
    """
    def side(rows: DataFrame, is_landed: bool) -> DataFrame:
        return rows.select(F.to_date(parse_load_timestamp(F.col("load_timestamp"))).alias("load_date"),
                           parse_amount(null_tokens(F.col("amount"))).alias("amount"), F.lit(is_landed).alias("landed"))

    def total(landed_rows: bool):
        amount = F.sum(F.when(F.col("landed") == landed_rows, F.col("amount")))
        return F.coalesce(amount, F.lit(0)).cast("decimal(28,2)")

    loads = side(delivered, False).unionByName(side(landed, True)).groupBy("load_date").agg(
        F.count_if(~F.col("landed")).alias("delivered_rows"), F.count_if("landed").alias("landed_rows"),
        total(False).alias("delivered_amount_usd"), total(True).alias("landed_amount_usd"))
    return loads.withColumn("is_reconciled", (F.col("delivered_rows") == F.col("landed_rows"))
                            & (F.col("delivered_amount_usd") == F.col("landed_amount_usd")))
