"""Refresh entry point, publishing and the tag vocabulary.

``refresh_all_catalogs`` builds per source the catalog of the latest crawl
that gives rows, and ``publish_catalogs`` replaces only
those sources in the published location (dynamic partition overwrite), so a
source whose crawls all failed keeps its previous catalog. Publishing the
same input again gives the same content, and a stopped run leaves either the
old or the new partition of a source, never both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.operators.ordering import global_rank
from catalogsmith.plans import catalogs as P
from catalogsmith.session import cut_lineage, published_path, scratch_path
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources.outputs import report
from catalogsmith.sources.tables import Tables

PUBLISHED_COLUMNS = ["source", "pos", "id", "name", "summary", "url", "categories", "tags"]
#: Declared, so that a place without catalogs can be read and a source named 007 stays text.
PUBLISHED_SCHEMA = (f"source string, pos int, id string, name string, summary string, url string, categories {CF.CATEGORY_ARRAY}, "
                    "tags array<string>, crawl_id long")


def refresh_catalogs(t: Tables, channels=None):
    """(published rows, failures): the chosen catalog of every source.

    That is the newest crawl (started_at, ties crawl_id) that gives rows. Crawls whose
    stored responses already show a failure are left out before any page is parsed. Of the
    others the newest is built, and for sources where it gives no rows the next 2, then 4 and so
    on at once, so a long run of failures takes few jobs. failures lists the crawls newer
    than the chosen one, with source and reason; a crawl that didn't fail but has no
    records has the reason 'no_rows'.
    """
    newest = Window.partitionBy("source").orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
    crawls = t.crawls.where(F.col("channel").isin(list(channels))) if channels else t.crawls
    ranked = crawls.select("source", "channel", "crawl_id", "started_at").join(P.early_failures(t), "crawl_id", "left").withColumn(
        "age", F.row_number().over(newest))
    # Crawls to build are counted apart from those that are known to fail.
    ranked = cut_lineage(ranked.withColumn("turn", F.when(F.col("reason").isNull(), F.count_if(F.col("reason").isNull()).over(
        newest.rowsBetween(Window.unboundedPreceding, 0)))))
    waiting, published, failures = ranked, [], [ranked.select("crawl_id", F.col("reason").isNotNull().alias("failed"), "reason")]
    first, last = 1, 1
    while found := waiting.where(F.col("turn") >= first).select("source", "channel", (F.col("turn") <= last).alias("now")).distinct().collect():
        now = waiting.where(F.col("turn").between(first, last))
        if jobs := [(r.source, r.channel) for r in found if r.now and (r.source, r.channel) in P.JOBS]:
            records, failed = P.all_catalogs(t.of_crawls(now), jobs)
            records = cut_lineage(records.select("source", *PUBLISHED_COLUMNS[1:], "crawl_id").join(now.select("crawl_id", "age"), "crawl_id"))
            chosen = records.groupBy("source").agg(F.min("age").alias("age"))
            published.append(records.join(chosen, ["source", "age"], "left_semi"))
            failures.append(failed.select("crawl_id", "failed", "reason"))
            waiting = waiting.join(chosen, "source", "left_anti")
        first, last = last + 1, 2 * last + 1
    rows = reduce(DataFrame.unionByName, published) if published else t.spark.createDataFrame([], f"{PUBLISHED_SCHEMA}, age int")
    taken = rows.groupBy("source").agg(F.min("age").alias("taken"))
    newer = ranked.join(taken, "source", "left").where("taken IS NULL OR age < taken")
    return rows.select("source", "crawl_id", *PUBLISHED_COLUMNS[1:]), without_rows(newer, rows, reduce(DataFrame.unionByName, failures))


def without_rows(crawls: DataFrame, records: DataFrame, failed: DataFrame) -> DataFrame:
    """(source, crawl_id, reason) of the ``crawls`` that gave no ``records``."""
    reasons = failed.where("failed").select("crawl_id", "reason")
    return crawls.select("source", "crawl_id").join(records.select("crawl_id").distinct(), "crawl_id", "left_anti").join(
        reasons, "crawl_id", "left").select("source", "crawl_id", F.coalesce("reason", F.lit("no_rows")).alias("reason"))


def refresh_all_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the catalog of its latest crawl that has rows; published together with the vocabulary.

    Catalogs and tags lie where ``published_path`` says, under the names catalogs and tags.
    Crawls tried in vain are reported with their reason.
    """
    rows, failures = refresh_catalogs(Tables(spark, root))
    report(failures, "failed-crawls")
    release(rows, published_path(spark, root, "catalogs"), published_path(spark, root, "tags"))
    return rows


def release(published: DataFrame, catalogs: str, tags: str) -> None:
    """Replace the published catalogs at ``catalogs``, then the vocabulary of them all at ``tags``.

    Sources without rows keep what they had. Run again after a stop, it gives the
    same output.
    """
    publish_catalogs(published, catalogs)
    write_vocabulary(vocabulary(read_published(published.sparkSession, catalogs)), tags)


def publish_catalogs(published: DataFrame, location: str) -> None:
    """Replace, per source, the catalog stored at ``location``.

    Only the sources present in ``published`` are overwritten; fields are
    stored in record order id, name, summary, url, categories, tags.
    """
    cols = PUBLISHED_COLUMNS + ["crawl_id"]
    if "crawl_id" not in published.columns:
        published = published.withColumn("crawl_id", F.lit(None).cast("long"))
    # Ranges of (source, pos): a large catalog is written by several tasks.
    (published.select(*cols).repartitionByRange("source", "pos").sortWithinPartitions("source", "pos")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("source").parquet(location))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """The published catalogs at ``location``, fields in record order."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(location).select(*PUBLISHED_COLUMNS)


def catalog_json_lines(published: DataFrame) -> DataFrame:
    """One text line per record that together form a JSON array per source.

    The first record opens the array, every later one starts with a comma
    and the last closes it, so writing a source's lines in pos order gives
    one JSON document without gathering the catalog into one value. Null
    fields are left out of each object.
    """
    record = F.to_json(F.struct("id", "name", "summary", "url", "categories", "tags"))
    last = published.groupBy("source").agg(F.max("pos").alias("last"))
    line = F.concat(F.when(F.col("pos") == 1, F.lit("[")).otherwise(F.lit(",")), record,
                    F.when(F.col("pos") == F.col("last"), F.lit("]")).otherwise(F.lit("")))
    return published.join(last, "source").select("source", "pos", line.alias("value"))


def write_catalog_json(published: DataFrame, location: str) -> None:
    """Write one JSON array file per source, records in pos order."""
    lines = catalog_json_lines(published)
    (lines.repartition("source").sortWithinPartitions("source", "pos").select("source", "value")
        .write.mode("overwrite").partitionBy("source").text(location))


def read_catalog_json(spark: SparkSession, location: str) -> DataFrame:
    """The JSON array document of every source at ``location``."""
    docs = spark.read.schema("value string, source string").text(location, wholetext=True)
    return docs.select("source", F.json_array_length("value").cast("int").alias("records"),
                       F.col("value").alias("json"))


# -------------------------------------------------------------- vocabulary
def vocabulary(records: DataFrame, with_counts: bool = False) -> DataFrame:
    """Distinct tags in code-point order with their 1-based rank.

    Records without tags add nothing; a tag repeated in one record counts
    that record once. Tags compare as exact strings.
    """
    tags = records.where(F.col("tags").isNotNull()).select(
        F.explode(F.array_distinct("tags")).alias("tag")).where(F.col("tag").isNotNull())
    if with_counts:
        vocab = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("records"))
    else:
        vocab = tags.distinct()
    return global_rank(vocab, "tag")


def tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tags of the freshly built catalogs, with record counts and rank."""
    published, _ = refresh_catalogs(Tables(spark, root))
    return vocabulary(published, with_counts=True).select("tag", "records", "rank")


def published_catalog_files(t: Tables):
    """(records, skipped paths) of the current 'data/' catalog versions."""
    files = CF.current_versions(t.catalog_files).where(
        F.col("path").startswith(CF.PUBLISHED_PREFIX) & (F.col("kind") == "catalog"))
    parsed = CF.parse_versions(files)
    skipped = parsed.where(F.col("records").isNull()).select("path", "file_id", "state")
    return CF.record_rows(parsed), skipped


def tag_vocabulary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct tags of the current published catalog files, written and read back.

    Paths whose current version cannot be read are reported.
    """
    records, skipped = published_catalog_files(Tables(spark, root))
    report(skipped, "skipped-catalog-paths")
    location = published_path(spark, root, "file-tags")
    write_vocabulary(vocabulary(records), location)
    return spark.read.parquet(location)


# The result of tag_vocabulary_refresh as plain SQL over the stored tables,
# written for DuckDB; it shares no code with the job and the tests compare them.
TAG_VOCABULARY_REFRESH_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) AS r
    FROM catalog_files WHERE starts_with(path, 'data/') AND kind = 'catalog')
  WHERE r = 1
), arrays AS (
  SELECT body::JSON AS j FROM current
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), records AS (
  SELECT unnest(json_extract(j, '$[*]')) AS rec FROM arrays
), tags AS (
  SELECT DISTINCT unnest(json_extract_string(rec, '$.tags[*]')) AS tag
  FROM records WHERE json_type(rec, '$.tags') = 'ARRAY'
)
SELECT tag, (row_number() OVER (ORDER BY tag))::INTEGER AS rank
FROM tags WHERE tag IS NOT NULL
"""


def write_vocabulary(vocab: DataFrame, location: str) -> None:
    """Replace the whole vocabulary at ``location``."""
    vocab.select("tag", "rank").write.mode("overwrite").parquet(location)


# ------------------------------------------------------------ publishing
def earlier_publication(t: Tables) -> DataFrame:
    """The catalogs published before this refresh: the current version of
    every source's 'data/<source>.json', in file order."""
    from catalogsmith.sources import config as C

    records, _ = published_catalog_files(t)
    sources = C.source_config(t.lookups).select(
        "source", F.concat(F.lit(CF.PUBLISHED_PREFIX), "source", F.lit(".json")).alias("path"))
    rec = records.join(F.broadcast(sources), "path", "inner")
    return rec.select("source", (F.col("idx") + 1).cast("int").alias("pos"), "id", "name",
                      "summary", "url", "categories", "tags")


def write_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the refreshed catalogs over the earlier publication and read back."""
    t = Tables(spark, root)
    location = scratch_path(spark, "published-catalogs")
    publish_catalogs(earlier_publication(t), location)
    published, _ = refresh_catalogs(t)
    publish_catalogs(published, location)
    return read_published(spark, location)


def export_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON array document per source, written as files and read back."""
    location = scratch_path(spark, "catalog-json")
    write_catalog_json(refresh_catalogs(Tables(spark, root))[0], location)
    return read_catalog_json(spark, location)


def write_tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Replace an older vocabulary (that of the first version of every
    catalog path) with the current one and read the location back."""
    t = Tables(spark, root)
    location = scratch_path(spark, "tag-vocabulary")
    files = t.catalog_files.where(F.col("path").startswith(CF.PUBLISHED_PREFIX))
    first = files.groupBy("path").agg(
        F.min(F.struct("written_at", "file_id")).getField("file_id").alias("file_id"))
    older = CF.record_rows(CF.parse_versions(files.join(first, ["path", "file_id"])))
    write_vocabulary(vocabulary(older), location)
    records, _ = published_catalog_files(t)
    write_vocabulary(vocabulary(records), location)
    return spark.read.parquet(location).select("tag", "rank")
