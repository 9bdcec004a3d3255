"""Stored views that later sessions open by their location alone.

Every view's rows are written as Parquet, and one catalogue lists where the
views of each version are. Publishing writes new files first and then lists
them all at once, so readers see either the old version or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.storage import path_exists

CATALOG_SCHEMA = "version long, view_name string, path string"


def _listed(spark: SparkSession, location: str) -> DataFrame:
    path = f"{location}/catalog"
    if not path_exists(spark, path):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def publish_views(spark: SparkSession, location: str, views: dict[str, DataFrame]) -> None:
    """Store the views as the next version of the catalogue at `location`; it replaces the one before as a whole."""
    version = (_listed(spark, location).agg(F.max("version")).first()[0] or 0) + 1
    entries = []
    for name, rows in views.items():
        path = f"{location}/{name}/version-{version}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        entries.append((version, name, path))
    spark.createDataFrame(entries, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}/catalog")


def open_views(spark: SparkSession, location: str) -> list[str]:
    """Register the latest version's views in a session, by their names, and return these in order."""
    listed = _listed(spark, location)
    latest = listed.join(listed.agg(F.max("version").alias("version")), "version").orderBy("view_name").collect()
    for entry in latest:
        spark.read.parquet(entry["path"]).createOrReplaceTempView(entry["view_name"])
    return [entry["view_name"] for entry in latest]


def describe_views(spark: SparkSession, location: str) -> list[tuple[str, str, int, str, int]]:
    """(view_name, column_name, position, data_type, row_count) of every column that a session finds at `location`."""
    found = []
    for name in open_views(spark, location):
        view = spark.table(name)
        n = view.count()
        found += [(name, column, place, kind, n) for place, (column, kind) in enumerate(view.dtypes, 1)]
    return found
