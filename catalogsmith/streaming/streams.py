"""Structured Streaming versions of the ingest and refresh jobs.

Each stream reads a stored table as it grows, keeps its progress and state
in a checkpoint folder, and writes every micro-batch through
``foreachBatch`` into a folder named by the batch id. A batch that is
replayed after a stop overwrites its own folder, so a restart neither loses
nor duplicates rows. Every function here runs its stream until all
available input is consumed (``availableNow``) and returns what the sink
then holds; calling it again with the same folders resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.plans import catalogs as P
from catalogsmith.plans.refresh import PUBLISHED_SCHEMA, vocabulary
from catalogsmith.session import cut_lineage, scratch_path
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources import directory as D
from catalogsmith.sources.releases import Releases
from catalogsmith.sources.tables import SCHEMAS, Tables, table_path


#: Bytes of the files that one batch takes. Every batch has costs of its own, so many small files share one.
BATCH_BYTES = 1 << 30


def _read_stream(spark: SparkSession, root: str, name: str):
    """Stream the files of one table; a table may be a folder of files or a
    single file inside the data folder."""
    path = table_path(root, name)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxBytesPerTrigger", BATCH_BYTES))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


#: Keeps stream state on disk: the ids of all feed lines ever seen do not fit into memory.
_STATE = ("spark.sql.streaming.stateStore.providerClass",
          "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(stream_writer, checkpoint: str) -> None:
    settings = SparkSession.active().conf
    before = settings.get(_STATE[0])
    settings.set(*_STATE)
    try:
        query = (stream_writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        settings.set(_STATE[0], before)
    if query.exception() is not None:
        raise query.exception()


def _latest_per_key(df: DataFrame, keys) -> DataFrame:
    """Rows of the greatest batch_id per key (the last emitted version)."""
    best = df.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return df.join(best, [*keys, "batch_id"], "inner").drop("batch_id")


# ------------------------------------------------------------ feed ingest
FEED_COLUMNS = ["row_id", "crawl_id", "page_no", "pos", "received_at", "parsed", "item_name",
                "product_name", "product_url"]


def run_directory_export_stream(spark: SparkSession, root: str, base: str) -> None:
    """Ingest the feed: drop every redelivered row_id, however late it comes
    (the stream keeps all row_ids seen in its state), quarantine broken
    lines, and write typed rows."""
    lines = _read_stream(spark, root, "directory_items")
    typed = D.parse_feed_lines(lines.dropDuplicates(["row_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        items = _batch_folder(f"{base}/items", batch_id)
        batch.write.mode("overwrite").parquet(items)
        (spark.read.schema(batch.schema).parquet(items).where(~F.col("parsed")).select("row_id", "crawl_id", "received_at")
            .write.mode("overwrite").parquet(_batch_folder(f"{base}/quarantine", batch_id)))

    _run(typed.writeStream.foreachBatch(write), f"{base}/checkpoint")


def stream_directory_export(spark: SparkSession, root: str) -> DataFrame:
    """Run the feed ingest stream over the stored feed and read its output."""
    base = scratch_path(spark, "stream-directory-export")
    run_directory_export_stream(spark, root, base)
    return spark.read.parquet(f"{base}/items").select(*FEED_COLUMNS)


# --------------------------------------------------------- fetch activity
LATENESS = "11 days"


def run_fetch_activity_stream(spark: SparkSession, root: str, base: str) -> None:
    """Hourly fetched pages and error responses per source, by fetch time.

    Rows may arrive up to eleven days after they were fetched. ``windows`` gets the
    windows that a batch changed, ``closed`` each window once: after the first batch
    with a row fetched eleven days past its end, from when on it takes no more rows.
    """
    snaps = _read_stream(spark, root, "snapshots").select("source", "fetched_at", "status")
    counts = (snaps.withWatermark("fetched_at", LATENESS)
              .groupBy("source", F.window("fetched_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("snapshots"),
                   F.count_if(F.col("status") >= 400).alias("errors"), F.max("fetched_at").alias("newest")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("source", F.col("w.start").alias("window_start"), "snapshots", "errors", "newest")
            .write.mode("overwrite").parquet(_batch_folder(f"{base}/windows", batch_id)))
        # Only what batches up to this one wrote: a batch that is replayed gives the same again.
        seen = spark.read.schema(WINDOWS).parquet(f"{base}/windows").where(F.col("batch_id") <= batch_id)
        newest = seen.agg(F.max("newest").alias("newest"))
        over = F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}") <= F.col("newest")
        ended = _latest_per_key(seen, WINDOW_KEY).drop("newest").join(F.broadcast(newest), over, "left_semi")  # newest is one row
        if batch_id:
            ended = ended.join(_closed_windows(spark, base).where(F.col("batch_id") < batch_id), WINDOW_KEY, "left_anti")
        ended.write.mode("overwrite").parquet(_batch_folder(f"{base}/closed", batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{base}/checkpoint")


WINDOW_KEY = ["source", "window_start"]
WINDOWS = "source string, window_start timestamp, snapshots long, errors long, newest timestamp, batch_id int"


def _closed_windows(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(WINDOWS.replace("newest timestamp, ", "")).parquet(f"{base}/closed")


def read_fetch_activity(spark: SparkSession, base: str) -> DataFrame:
    """(source, window_start, snapshots, errors, closed) of every window that the stream has met so far."""
    closed = _closed_windows(spark, base).drop("batch_id")
    still_open = _latest_per_key(spark.read.schema(WINDOWS).parquet(f"{base}/windows"), WINDOW_KEY).drop("newest").join(closed, WINDOW_KEY, "left_anti")
    return closed.withColumn("closed", F.lit(True)).unionByName(still_open.withColumn("closed", F.lit(False)))


def stream_fetch_activity(spark: SparkSession, root: str) -> DataFrame:
    """Run the fetch activity stream over the stored responses; windows still open are counted as far as they came."""
    base = scratch_path(spark, "stream-fetch-activity")
    run_fetch_activity_stream(spark, root, base)
    return read_fetch_activity(spark, base).drop("closed")


# ------------------------------------------------------- tag vocabulary
def run_tag_vocabulary_stream(spark: SparkSession, root: str, base: str) -> None:
    """Keep the vocabulary of the current catalog versions.

    The stream keeps, per path, the greatest (written_at, file_id) version
    seen, so an older version arriving late never replaces a newer one. On
    every batch the vocabulary is rebuilt from those versions and the
    published vocabulary is overwritten.
    """
    files = _read_stream(spark, root, "catalog_files")
    current = files.groupBy("path").agg(
        F.max(F.struct("written_at", "file_id", "kind", "body")).alias("v"))

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("path", "v.*").where(
            F.col("path").startswith(CF.PUBLISHED_PREFIX) & (F.col("kind") == "catalog"))
        records = CF.record_rows(CF.parse_versions(versions), keep=("file_id", "path"))
        vocabulary(records).select("tag", "rank").write.mode("overwrite").parquet(
            f"{base}/vocabulary")

    _run(current.writeStream.outputMode("complete").foreachBatch(write), f"{base}/checkpoint")


def stream_tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Run the vocabulary stream over the catalog file versions and read its output."""
    base = scratch_path(spark, "stream-tag-vocabulary")
    run_tag_vocabulary_stream(spark, root, base)
    return spark.read.parquet(f"{base}/vocabulary").select("tag", "rank")


# ------------------------------------------------------- catalog builds
class ArrivedTables(Tables):
    """The stored tables as a stream has seen them: the crawls a batch touched, with their pages that have arrived so far.

    Arrived pages lie in one folder for each batch and day on which crawls began, so only the days of
    these crawls are read, however long the stream has run. ``batches`` names the batches that
    brought pages of these crawls, if that is known; then no others are read.
    """

    def __init__(self, spark, root, arrived: str, crawl_ids: DataFrame, batches: list[int] | None = None):
        super().__init__(spark, root)
        self.arrived = arrived
        self.crawl_ids = crawl_ids
        self.batches = batches
        # One value for each day, however many crawls there are.
        self.days = [r.day for r in self.crawls.select(F.to_date("started_at").alias("day")).distinct().collect()]

    @property
    def snapshots(self) -> DataFrame:
        pages = self.spark.read.schema(f"{ARRIVED}, batch_id int, started_on date").parquet(self.arrived)
        if self.batches is not None:
            pages = pages.where(F.col("batch_id").isin(self.batches))
        # Pages that came before the row of their crawl have no day.
        return pages.where(F.col("started_on").isNull() | F.col("started_on").isin(self.days)).select(SCHEMAS["snapshots"].names)

    @property
    def crawls(self) -> DataFrame:
        return super().crawls.join(self.crawl_ids, "crawl_id", "left_semi")


ARRIVED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["snapshots"])
WEB_JOBS = [k for k in P.JOBS if k[1] in ("web", "api")]


def store_arrived(batch: DataFrame, crawls: DataFrame, folder: str) -> None:
    """Write the pages of a batch, split by the day on which their crawl began; pages of no crawl are left out."""
    days = crawls.select("crawl_id", F.to_date("started_at").alias("started_on"))
    # By ranges, so that the pages of a day lie in one file or a few, not in one from every task.
    (batch.where("crawl_id IS NOT NULL").join(days, "crawl_id", "left").select(*SCHEMAS["snapshots"].names, "started_on")
        .repartitionByRange("started_on", "snapshot_id")
        .write.mode("overwrite").partitionBy("started_on").parquet(folder))


def run_catalog_build_stream(spark: SparkSession, root: str, base: str) -> None:
    """Rebuild the catalog of every crawl whose pages arrive, then publish.

    Arrived snapshots are appended per batch; each crawl touched by a batch
    is rebuilt from all its arrived pages and its result (possibly none) is
    recorded under the batch id. Each batch then puts a new release in force with,
    per source, the latest crawl whose latest rebuild has rows. Should a late page
    spoil the only good crawl of a source, its catalog goes with that release.
    """
    snaps = _read_stream(spark, root, "snapshots")

    def write(batch: DataFrame, batch_id: int) -> None:
        store_arrived(batch, Tables(spark, root).crawls, _batch_folder(f"{base}/arrived", batch_id))
        touched = batch.where(F.col("crawl_id").isNotNull()).select("crawl_id").distinct()
        touched.write.mode("overwrite").parquet(_batch_folder(f"{base}/rebuilt", batch_id))
        stored = spark.read.schema("crawl_id long").parquet(_batch_folder(f"{base}/rebuilt", batch_id))
        # The batches that touched a crawl are those with its pages.
        with_pages = _rebuilt(spark, base).join(stored, "crawl_id", "left_semi").select("batch_id").distinct().collect()
        arrived = ArrivedTables(spark, root, f"{base}/arrived", stored, [r.batch_id for r in with_pages])
        built, _ = P.all_catalogs(arrived, WEB_JOBS)
        built.drop("channel").write.mode("overwrite").parquet(_batch_folder(f"{base}/built", batch_id))
        _publish_latest(spark, root, base)

    _run(snaps.writeStream.foreachBatch(write), f"{base}/checkpoint")


CATALOGS = ["source", "crawl_id", "pos", "id", "name", "summary", "url", "categories", "tags"]


def _rebuilt(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema("crawl_id long, batch_id int").parquet(f"{base}/rebuilt")


def _publish_latest(spark: SparkSession, root: str, base: str) -> None:
    last = _rebuilt(spark, base).groupBy("crawl_id").agg(F.max("batch_id").alias("batch_id"))
    built = spark.read.schema(f"{PUBLISHED_SCHEMA}, batch_id int").parquet(f"{base}/built")
    crawls = Tables(spark, root).crawls.select("crawl_id", "started_at")
    ok = built.select("source", "crawl_id", "batch_id").distinct().join(last, ["crawl_id", "batch_id"]).join(crawls, "crawl_id")
    chosen = cut_lineage(ok.groupBy("source").agg(F.max(F.struct("started_at", "crawl_id", "batch_id")).alias("c")).select(
        "source", "c.crawl_id", "c.batch_id"))
    # At most one batch for each source; the catalogs of other batches stay unread.
    batches = [r.batch_id for r in chosen.select("batch_id").distinct().collect()]
    catalogs = built.where(F.col("batch_id").isin(batches)).join(chosen, ["source", "crawl_id", "batch_id"]).select(CATALOGS)
    Releases(spark, f"{base}/published").write(lambda folder: catalogs.write.parquet(f"{folder}/catalogs"))


def read_built_catalogs(spark: SparkSession, base: str) -> DataFrame:
    """The catalogs that the stream has in force."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{Releases(spark, f'{base}/published').current()}/catalogs").select(CATALOGS)


def stream_catalog_builds(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalog build stream over the stored responses and read its output."""
    base = scratch_path(spark, "stream-catalog-builds")
    run_catalog_build_stream(spark, root, base)
    return read_built_catalogs(spark, base)
