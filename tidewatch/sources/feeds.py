"""Batch readers for raw CSV feed files.

Files have one header row and optional `"` quoting with doubled inner quotes;
quoted values may hold line breaks.
Columns bind by header name, so a source system may reorder its columns;
the null tokens '', 'N/A' and 'NULL' become NULL and every value stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.functions.parsing import null_tokens
from tidewatch.sources.tables import FEED_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"


def _csv(spark: SparkSession):
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True)


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text under the header's names, plus `_corrupt_record` for rows of the wrong length."""
    header = _csv(spark).csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header] + [StructField(CORRUPT_COLUMN, StringType())])
    return (_csv(spark).schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path))


def split_malformed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that parsed, records whose field count did not match the header)."""
    checked = raw.cache()
    good = checked.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = checked.where(F.col(CORRUPT_COLUMN).isNotNull())
    return good, bad


def read_feed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The parsed rows of a CSV feed, bound by header name to `columns`, null tokens as NULL.

    A column the header lacks comes back NULL; malformed records are left out
    (see `split_malformed` to keep them).
    """
    good, _ = split_malformed(read_raw_feed(spark, path))
    present = set(good.columns)
    return good.select(*[
        (null_tokens(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c) for c in columns
    ])


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, FEED_COLUMNS["raw_customer"])


def load_accounts(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, FEED_COLUMNS["raw_account"])


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, FEED_COLUMNS["raw_transactions"])


def load_rules(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, FEED_COLUMNS["raw_rule"])


def load_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, FEED_COLUMNS["raw_watchlist"])
