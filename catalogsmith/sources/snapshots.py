"""Stored HTTP responses: effective pages per crawl and the ingest check.

A page may be stored several times in one crawl (a failed attempt, then a
retry). The effective snapshot of a (crawl_id, page_no) is the one fetched
last, ties broken by the larger snapshot_id; rows without a crawl_id belong to
no crawl and are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsmith.sources.config import with_config
from catalogsmith.session import task_count



def late_after(c_late, c_early, hours: int = 1):
    """True when ``c_late`` is more than ``hours`` hours after ``c_early``."""
    return c_late > c_early + F.make_dt_interval(hours=F.lit(hours))


def effective_flag(snapshots: DataFrame) -> DataFrame:
    """Add ``effective``: the snapshot is the last stored attempt of its page.

    Only slim key columns take part in the window; per page there are just a
    handful of attempts, so every window partition is small.
    """
    slim = snapshots.where(F.col("crawl_id").isNotNull()).groupBy("crawl_id", "page_no").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).getField("snapshot_id").alias("snapshot_id")
    ).select("snapshot_id", F.lit(True).alias("effective"))
    return snapshots.join(slim, "snapshot_id", "left").withColumn(
        "effective", F.coalesce("effective", F.lit(False))
    )


def effective_pages(snapshots: DataFrame, layouts=None) -> DataFrame:
    """The effective snapshot of every (crawl_id, page_no), bodies included.

    Snapshots are chosen without their bodies. The chosen ones are then spread
    by snapshot_id over the session's task count, the distribution that page
    parsing asks for, so bodies move once.
    """
    s = snapshots.where(F.col("crawl_id").isNotNull())
    if layouts:
        s = s.where(F.col("layout").isin(list(layouts)))
    chosen = s.groupBy("crawl_id", "page_no").agg(F.max(F.struct("fetched_at", "snapshot_id"))["snapshot_id"].alias("snapshot_id"))
    return s.repartition(task_count(s.sparkSession), "snapshot_id").join(chosen.select("snapshot_id"), "snapshot_id", "left_semi")


def pages_with_settings(pages: DataFrame, lookups: DataFrame, empty_denylists=False) -> DataFrame:
    """Attach the parsing settings of each page's source as columns."""
    out = with_config(pages, lookups, "category_denylist", "product_denylist",
                      "category_denyprefix", "root_class")
    if empty_denylists:
        empty = F.array().cast("array<string>")
        out = (out.withColumn("category_denylist", empty)
                  .withColumn("category_denyprefix", empty))
    return out


def ingest_snapshots(snapshots: DataFrame, crawls: DataFrame) -> DataFrame:
    """Check every stored response and say whether it is usable.

    usable: it belongs to a crawl of the same source, has status 200 (any
    status for card-grid pages, whose site serves content with errors), has a
    body and is the effective snapshot of its page. reason names the first
    failing check.
    """
    c = crawls.select("crawl_id", F.col("source").alias("_crawl_source"))
    s = effective_flag(snapshots).join(c, "crawl_id", "left")
    ok_status = (F.col("layout") == "grid_cards") | (F.col("status") == 200)
    reason = (
        F.when(F.col("crawl_id").isNull() | F.col("_crawl_source").isNull(), "no_crawl")
        .when(F.col("_crawl_source") != F.col("source"), "source_mismatch")
        .when(~F.col("effective"), "superseded")
        .when(~ok_status, "http_status")
        .when(F.col("body").isNull(), "no_body")
    )
    return s.select(
        "snapshot_id", "crawl_id", "source", "layout", "page_no",
        reason.isNull().alias("usable"),
        reason.alias("reason"),
        F.length("body").alias("body_chars"),
        late_after(F.col("stored_at"), F.col("fetched_at")).alias("late"),
        "body", "url", "status", "fetched_at", "stored_at",
    )
