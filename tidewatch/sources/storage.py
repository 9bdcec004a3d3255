"""Write-once table storage on any Hadoop-compatible file system.

A stage writes its table into a fresh attempt folder and is complete once
that folder holds Spark's `_SUCCESS` marker. Readers take the first complete
attempt, so a run that stops part-way resumes by skipping finished stages, and
nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def absolute_path(spark: SparkSession, path: str) -> str:
    """The path from the root of its file system, as the names of files read from it show it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getRawPath()


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, length, modification time) of each entry in a folder; empty when absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)]


class TableStore:
    """Named Parquet tables under one run folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def location(self, name: str) -> str | None:
        """Folder of the first complete attempt of `name`, if any."""
        base = f"{self.root}/{name}"
        for entry, _, _ in sorted(list_dir(self.spark, base)):
            if path_exists(self.spark, f"{base}/{entry}/_SUCCESS"):
                return f"{base}/{entry}"
        return None

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Read `name` if a complete attempt exists, else build, write and read it back."""
        if name in self._cache:
            return self._cache[name]
        where = self.location(name)
        if where is None:
            where = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(where)
        df = self.spark.read.parquet(where)
        self._cache[name] = df
        return df

    def has(self, name: str) -> bool:
        return name in self._cache or self.location(name) is not None


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared checkpoint folder and read it back.

    Unlike `checkpoint()`, the result carries no memory of the plan that made
    it, so loops that feed each step's output into the next keep a plan of
    constant size.
    """
    from tidewatch.session import checkpoint_root

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tidewatch-steps/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
