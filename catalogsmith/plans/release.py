"""The public release: every catalog there is, and one tag vocabulary over all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.plans import refresh
from catalogsmith.session import cut_lineage, published_path
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources.outputs import report
from catalogsmith.sources.releases import Releases
from catalogsmith.sources.tables import Tables

RELEASE_SCHEMA = ("path string, idx int, crawl_id long, file_id long, id string, name string, summary string, url string, "
                  f"categories {CF.CATEGORY_ARRAY}, tags array<string>")
_RECORD = ["id", "name", "summary", "url", "categories", "tags"]


def readable_catalogs(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, passed over): the latest version of each path that is a JSON array.

    Passed over are the newer versions, which are missing or broken, and all versions of
    a path that never had a good one.
    """
    parsed = CF.parse_versions(files)
    states = cut_lineage(parsed.select("path", "file_id", "written_at", "state"))
    good = ~F.col("state").isin("missing", "unparsable")
    version = F.struct("written_at", "file_id")
    chosen = states.groupBy("path").agg(F.max(F.when(good, version)).alias("chosen"))
    passed = states.join(chosen, "path").where(~good & (F.col("chosen").isNull() | (version > F.col("chosen"))))
    keys = chosen.where("chosen IS NOT NULL").select("path", "chosen.file_id")
    records = CF.record_rows(CF.parse_versions(files.join(keys, ["path", "file_id"], "left_semi")))
    return records, passed.select("path", "file_id", "state")


def release_records(fresh: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, passed over) of a release: ``fresh`` catalogs of sources, and the files of all other paths.

    ``fresh`` has source, pos and crawl_id. idx is the place in the catalog, from 0.
    Nothing is merged.
    """
    path = F.concat(F.lit(CF.PUBLISHED_PREFIX), "source", F.lit(".json"))
    built = fresh.select(path.alias("path"), (F.col("pos") - 1).alias("idx"), "crawl_id", F.lit(None).cast("long").alias("file_id"), *_RECORD)
    kept = files.where(F.col("path").startswith(CF.PUBLISHED_PREFIX)).join(built.select("path").distinct(), "path", "left_anti")
    records, passed = readable_catalogs(kept)
    return built.unionByName(records.select("path", "idx", F.lit(None).cast("long").alias("crawl_id"), "file_id", *_RECORD)), passed


def write_release(records: DataFrame, releases: Releases) -> str:
    """Write ``records``, each catalog as a JSON array, and the vocabulary of them all; returns the folder.

    They are the folders records, json and tags, which come into force together.
    """

    def fill(folder: str) -> None:
        (records.repartitionByRange("path", "idx").sortWithinPartitions("path", "idx").write.parquet(f"{folder}/records"))
        stored = read_release(records.sparkSession, folder)
        refresh.write_catalog_json(stored.withColumnsRenamed({"path": "source"}).withColumn("pos", F.col("idx") + 1), f"{folder}/json")
        refresh.write_vocabulary(refresh.vocabulary(stored), f"{folder}/tags")

    return releases.write(fill)


def read_release(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the release in ``folder``."""
    return spark.read.schema(RELEASE_SCHEMA).parquet(f"{folder}/records")


def release_all_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Publish fresh catalogs of the crawled sources with all hand-kept ones, and return the records in force.

    A source without a successful crawl keeps the last readable version of its file, as
    hand-kept catalogs do. Both cases are reported.
    """
    t = Tables(spark, root)
    fresh, _ = refresh.refresh_catalogs(t)
    records, passed = release_records(fresh, t.catalog_files)
    report(passed, "passed-over-versions")
    report(t.crawls.select("source").distinct().join(fresh.select("source").distinct(), "source", "left_anti"), "sources-without-crawl")
    return read_release(spark, write_release(records, Releases(spark, published_path(spark, root, "releases"))))
