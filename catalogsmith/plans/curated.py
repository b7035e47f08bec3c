"""Checks of the curated supplements, the records that people write by hand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.operators import quality as Q
from catalogsmith.plans import catalogs as P
from catalogsmith.session import bounded_broadcast, cut_lineage
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources import config as C
from catalogsmith.sources.tables import Tables


def _of_sources(t: Tables, prefix: str) -> DataFrame:
    """Versions of the file ``<prefix><source>.json`` of each configured source, with source and tag_prefix."""
    sources = C.source_config(t.lookups).select("source", "tag_prefix", F.concat(F.lit(prefix), "source", F.lit(".json")).alias("path"))
    return t.catalog_files.join(bounded_broadcast(sources, C.FEW_SOURCES), "path")


def validate_curated_supplements(spark: SparkSession, root: str) -> DataFrame:
    """What is wrong with each record of every supplement version; a version that can't be read has one row with idx -1."""
    parsed = CF.parse_versions(_of_sources(Tables(spark, root), CF.CURATED_PREFIX))
    unreadable = parsed.where("state = 'unparsable'").select(
        "file_id", F.lit(-1).alias("idx"), F.lit("unreadable").alias("rule"), F.lit("").alias("path"), "source", F.lit(None).cast("string").alias("id"))
    return Q.supplement_violations(CF.record_rows(parsed, keep=("file_id", "source", "tag_prefix"))).unionByName(unreadable)


def stale_records(curated: DataFrame, versions: DataFrame, published: DataFrame, extracted: DataFrame, crawls: DataFrame) -> DataFrame:
    """(source, idx, id, last_extracted) of ``curated`` records whose service is gone.

    A service is still there if the source's latest crawl in ``extracted`` (source,
    crawl_id, id) has its id, or a ``published`` record does that doesn't come from the
    supplement itself: published catalogs hold copies of it, so records equal to one of any
    supplement version in ``versions`` don't count. last_extracted is the start of the last
    crawl that had the id. Sources without crawls in ``extracted`` have no rows.
    """
    content = F.to_json(F.struct("id", "name", "summary", "url", "categories", "tags")).alias("content")
    own = published.select("source", "id", content).join(versions.select("source", content).distinct(), ["source", "content"], "left_anti")
    started = extracted.join(crawls.select("crawl_id", "started_at"), "crawl_id")
    latest = started.groupBy("source").agg(F.max(F.struct("started_at", "crawl_id"))["crawl_id"].alias("crawl_id"))
    there = started.join(latest, ["source", "crawl_id"]).select("source", "id").union(own.select("source", "id"))
    seen = started.where("id IS NOT NULL").groupBy("source", "id").agg(F.max("started_at").alias("last_extracted"))
    return (curated.where("id IS NOT NULL").join(latest.select("source"), "source", "left_semi").join(there, ["source", "id"], "left_anti")
            .join(seen, ["source", "id"], "left").select("source", "idx", "id", "last_extracted"))


def stale_curated_records(spark: SparkSession, root: str) -> DataFrame:
    """Curated records of the current supplements that match no extracted or published service any more."""
    t = Tables(spark, root)
    records = lambda files: CF.record_rows(CF.parse_versions(files), keep=("source",))
    supplements = _of_sources(t, CF.CURATED_PREFIX)
    # A crawl that only has curated rows counts as successful, so each crawl keeps a row without an id.
    rows = [job(t, ["id"]).rows.select(F.lit(source).alias("source"), "crawl_id", F.when(F.coalesce(F.col("origin") != "curated", F.lit(True)), F.col("id")).alias("id"))
            for (source, _), job in P.JOBS.items()]
    extracted = cut_lineage(reduce(DataFrame.unionByName, rows).distinct())
    return stale_records(records(CF.current_versions(supplements)), records(supplements), records(CF.current_versions(_of_sources(t, CF.PUBLISHED_PREFIX))),
                         extracted, t.crawls)
