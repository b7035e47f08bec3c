"""How records of catalog files changed from version to version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.session import cut_lineage
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources.outputs import stored
from catalogsmith.sources.tables import Tables

_CONTENT = ["name", "summary", "url", "categories", "tags"]


def record_spells(files: DataFrame) -> DataFrame:
    """(path, id, file_id, valid_from, valid_to, name, summary, url, categories, tags), a row for each spell.

    A spell is a longest run of versions of a path that hold an id with the same content.
    It holds from the time its first version was written until the next version after it,
    or still (null). At any time the spells in force are the catalog as it stood then.
    Versions that are no JSON array count as never written; an empty array ends all spells.
    Of an id repeated in a version the first record counts, and records without one don't.
    """
    parsed = CF.parse_versions(files)
    # Versions are numbered without their bodies, and only the numbers meet the records.
    good = cut_lineage(parsed.where(F.col("records").isNotNull()).select("path", "file_id", "written_at"))
    order = Window.partitionBy("path").orderBy("written_at", "file_id")
    versions = good.select("path", "file_id", "written_at", F.row_number().over(order).alias("version"))
    first = F.min_by(F.struct(*_CONTENT), "idx").alias("content")
    records = CF.record_rows(parsed).where(F.col("id").isNotNull()).groupBy("path", "file_id", "id").agg(first)
    # A record's versions stand in one row each; a spell begins where the one before differs or is further back.
    own = Window.partitionBy("path", "id").orderBy("version")
    placed = records.join(versions, ["path", "file_id"])
    goes_on = (F.lag("version").over(own) == F.col("version") - 1) & F.lag("content").over(own).eqNullSafe(F.col("content"))
    spell = F.count_if(~F.coalesce("goes_on", F.lit(False))).over(own.rowsBetween(Window.unboundedPreceding, 0))
    spells = placed.withColumn("goes_on", goes_on).withColumn("spell", spell).groupBy("path", "id", "spell").agg(
        F.min_by(F.struct("file_id", F.col("written_at").alias("valid_from"), "content"), "version").alias("begin"), F.max("version").alias("last"))
    after = versions.select("path", (F.col("version") - 1).alias("last"), F.col("written_at").alias("valid_to"))
    return spells.join(after, ["path", "last"], "left").select(
        "path", "id", "begin.file_id", "begin.valid_from", "valid_to", *(F.col(f"begin.content.{x}").alias(x) for x in _CONTENT))


def catalog_at(spells: DataFrame, time) -> DataFrame:
    """The spells in force at ``time``, a timestamp column or value."""
    return spells.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def catalog_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of every record in the catalog files and curated supplements, stored by path."""
    return stored(record_spells(Tables(spark, root).catalog_files), "record-history")
