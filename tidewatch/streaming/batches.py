"""Run reductions of the transaction feed batch by batch with Structured Streaming.

Each micro-batch holds files that have not been processed yet. Its reduced rows
are written once under the number of the batch, and the checkpoint moves on
after that. A batch that was stopped comes again with the same files and the
same number, and finds what it has already written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.parsing import null_tokens
from tidewatch.sources.storage import TableStore
from tidewatch.sources.tables import FEED_COLUMNS
from tidewatch.streaming.landing import feed_schema, feed_stream, read_landed

FEED = "raw_transactions"


def reduce_feed(spark: SparkSession, landing_dir: str, root: str, parts: dict[str, Callable[[DataFrame], DataFrame]],
                files_per_batch: int = 100) -> dict[str, DataFrame]:
    """Apply `parts` to every new micro-batch of the transaction feed; return each part's rows of all batches so far.

    A part takes a batch of raw rows, null tokens as NULL. Progress and results
    are kept under `root`, which belongs to one set of parts and one folder.
    """
    def write(batch: DataFrame, number: int) -> None:
        for name, part in parts.items():
            TableStore(batch.sparkSession, f"{root}/{name}").table(f"batch={number:09d}", lambda part=part: part(batch))

    stream = feed_stream(spark, landing_dir, FEED, files_per_batch=files_per_batch).select(
        *(null_tokens(F.col(c)).alias(c) for c in FEED_COLUMNS[FEED]))
    stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    nothing = spark.createDataFrame([], feed_schema(FEED))
    return {name: read_landed(spark, f"{root}/{name}", part(nothing).schema) for name, part in parts.items()}
