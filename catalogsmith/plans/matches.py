"""Which services stand for each other: across vendors, and after an id changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.operators.counterparts import closest_in_other_groups
from catalogsmith.plans.refresh import refresh_catalogs
from catalogsmith.plans.reports import catalog_rows, lineage_groups
from catalogsmith.session import cut_lineage
from catalogsmith.sources.tables import Tables


def closest_services(published: DataFrame) -> DataFrame:
    """(source, id, other_source, match_id, similarity) of ``published`` catalogs, by the words of name and summary.

    Of an id listed more than once the first row counts.
    """
    first = published.where("id IS NOT NULL").groupBy("source", "id").agg(F.min_by(F.struct("name", "summary"), "pos").alias("first"))
    texts = first.select(F.col("source").alias("grp"), "id", F.concat_ws(" ", "first.name", "first.summary").alias("text"))
    return closest_in_other_groups(texts).withColumnsRenamed({"grp": "source", "other": "other_source"})


def closest_services_across_sources(spark: SparkSession, root: str) -> DataFrame:
    """For every service of the refreshed catalogs, the most similar service of each other vendor."""
    return closest_services(refresh_catalogs(Tables(spark, root))[0])


def successors(rows: DataFrame) -> DataFrame:
    """(source, id, successors, last_listed) of the ids that a source's latest catalog no longer lists.

    ``rows`` are the source, crawl_id, started_at, id and url of every catalog row of all
    crawls. successors are the listed ids that are linked with the id through shared
    URLs, in code-point order; none if the service is gone.
    """
    latest = rows.groupBy("source").agg(F.max(F.struct("started_at", "crawl_id"))["crawl_id"].alias("latest"))
    known = rows.where("id IS NOT NULL").join(latest, "source").groupBy("source", "id").agg(
        F.max(F.col("crawl_id") == F.col("latest")).alias("listed"), F.max("started_at").alias("last_listed"))
    lineage = lineage_groups(cut_lineage(rows.where("id IS NOT NULL").select("source", "id", "url").distinct()))
    services = cut_lineage(known.join(lineage.select("source", "id", "lineage"), ["source", "id"]))
    heirs = services.where("listed").groupBy("source", "lineage").agg(F.array_sort(F.collect_list("id")).alias("successors"))
    return services.where("NOT listed").join(heirs, ["source", "lineage"], "left").select(
        "source", "id", F.coalesce("successors", F.array().cast("array<string>")).alias("successors"), "last_listed")


def retired_service_successors(spark: SparkSession, root: str) -> DataFrame:
    """Every service id that is no longer listed, with the ids under which the service goes on."""
    return successors(catalog_rows(Tables(spark, root), ["id", "url"]).select("source", "crawl_id", "started_at", "id", "url"))
