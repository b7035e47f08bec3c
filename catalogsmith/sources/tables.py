"""Readers for the stored crawl tables, each with a declared schema.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a
declared schema keeps column pruning and filter pushdown working and makes a
changed upstream type fail at the scan instead of deep inside a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWLS = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

DIRECTORY_ITEMS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("item_json", T.StringType()),
    ]
)

CATALOG_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lookup_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "crawls": CRAWLS,
    "snapshots": SNAPSHOTS,
    "directory_items": DIRECTORY_ITEMS,
    "catalog_files": CATALOG_FILES,
    "lookups": LOOKUPS,
}


def table_path(root: str, name: str) -> str:
    """Path of the stored table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The five stored tables of one data root, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def crawls(self) -> DataFrame:
        return read_table(self.spark, self.root, "crawls")

    @property
    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.root, "snapshots")

    @property
    def directory_items(self) -> DataFrame:
        return read_table(self.spark, self.root, "directory_items")

    @property
    def catalog_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "catalog_files")

    def of_crawls(self, crawls: DataFrame) -> Tables:
        """The same tables for a job over some crawls only; ``crawls`` has a crawl_id column."""
        return _SomeCrawls(self, crawls)

    @cached_property
    def lookups(self) -> DataFrame:
        return read_table(self.spark, self.root, "lookups")


class _SomeCrawls(Tables):
    def __init__(self, tables: Tables, crawls: DataFrame):
        super().__init__(tables.spark, tables.root)
        self.lookups = tables.lookups
        self._crawls = super().crawls.join(crawls.select("crawl_id"), "crawl_id", "left_semi")

    @property
    def crawls(self) -> DataFrame:
        return self._crawls
