"""Landing raw feed files into bronze tables with Structured Streaming.

A file-stream source remembers (in its checkpoint) which files it has read,
and the Parquet file sink commits each micro-batch exactly once through its
own metadata log, so rerunning the job, or restarting it after a stop at any
point, loads every file exactly once. Null tokens become NULL on the way in;
nothing else changes. CSV records whose field count does not match the header
go to a quarantine table instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from tidewatch.functions.parsing import null_tokens
from tidewatch.sources.feeds import CORRUPT_COLUMN, read_raw_feed, split_malformed
from tidewatch.sources.storage import TableStore, list_dir
from tidewatch.sources.tables import FEED_COLUMNS


# The file source skips files older than this, compared with the newest file that it has seen.
ANY_AGE = "36500d"


def feed_schema(feed: str) -> StructType:
    return StructType([StructField(c, StringType()) for c in FEED_COLUMNS[feed]])


def feed_stream(spark: SparkSession, landing_dir: str, feed: str, file_format: str = "parquet",
                files_per_batch: int = 1000) -> DataFrame:
    """Stream of a feed's files in `landing_dir`, bound by name.

    An entry named `<feed>*.<format>` is a file or a folder of part files. Files
    count as new by name, however old their modification time is.
    """
    return (spark.readStream.option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch)
            .schema(feed_schema(feed)).format(file_format).load(f"{landing_dir}/{feed}*.{file_format}"))


def read_landed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Union of the complete micro-batch outputs written under `folder`."""
    store = TableStore(spark, folder)
    paths = [store.location(name) for name, _, _ in sorted(list_dir(spark, folder))]
    paths = [p for p in paths if p is not None]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _csv_batch_writer(feed: str, bronze_dir: str, quarantine_dir: str):
    """foreachBatch function: read each new file by its own header, write the batch once."""

    def write(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        paths = sorted(r["path"] for r in files.select("path").collect())
        if not paths:
            return
        good_parts, bad_parts = [], []
        for path in paths:
            good, bad = split_malformed(read_raw_feed(spark, path))
            present = set(good.columns)
            good_parts.append(good.select(*[
                (null_tokens(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c)
                for c in FEED_COLUMNS[feed]]))
            bad_parts.append(bad.select(F.col(CORRUPT_COLUMN).alias("record"), F.lit(path).alias("file_path")))
        name = f"batch={batch_id:09d}"
        TableStore(spark, bronze_dir).table(name, lambda: reduce(DataFrame.unionByName, good_parts))
        TableStore(spark, quarantine_dir).table(name, lambda: reduce(DataFrame.unionByName, bad_parts))

    return write


BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modificationTime", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])
QUARANTINE_SCHEMA = StructType([StructField("record", StringType()), StructField("file_path", StringType())])


def land_feed(spark: SparkSession, landing_dir: str, feed: str, bronze_dir: str, quarantine_dir: str,
              checkpoint_dir: str, file_format: str = "parquet", files_per_batch: int = 100) -> DataFrame:
    """Load every not-yet-loaded file of `feed` and return the bronze table.

    Parquet files stream straight into a Parquet file sink. CSV files are
    tracked by a stream of file paths (file contents are not read by it);
    each micro-batch reads its files with their own headers, so columns bind
    by name, and writes bronze and quarantine rows once per batch.
    """
    if file_format == "csv":
        files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch)
                 .load(f"{landing_dir}/{feed}*.csv").select("path"))
        query = (files.writeStream.foreachBatch(_csv_batch_writer(feed, bronze_dir, quarantine_dir))
                 .option("checkpointLocation", f"{checkpoint_dir}/files").trigger(availableNow=True).start())
        query.awaitTermination()
        return read_landed(spark, bronze_dir, feed_schema(feed))
    stream = feed_stream(spark, landing_dir, feed, file_format)
    bronze = stream.select(*[null_tokens(F.col(c)).alias(c) for c in FEED_COLUMNS[feed]])
    query = (bronze.writeStream.format("parquet").option("path", bronze_dir)
             .option("checkpointLocation", f"{checkpoint_dir}/bronze").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(feed_schema(feed)).parquet(bronze_dir)
