"""Streams that stop and go on give the same as a batch job over all rows."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from catalogsmith.plans import refresh
from catalogsmith.sources.tables import SCHEMAS, Tables
from catalogsmith.streaming import streams


def in_parts(spark, root, target, n):
    """Functions that each add a share of the snapshots under ``root`` to ``target``, in order of arrival; other tables are linked."""
    for name in ("crawls", "catalog_files", "lookups", "directory_items"):
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    rows = Tables(spark, root).snapshots.withColumn("part", F.ntile(n).over(Window.orderBy("stored_at", "snapshot_id")))
    for part in range(1, n + 1):
        yield lambda: rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            os.path.join(target, "snapshots.parquet"))


def test_each_hour_closes_once_over_restarts(spark, odd_root, tmp_path):
    base, closed = str(tmp_path / "out"), []
    root = tmp_path / "tables"
    root.mkdir()
    for add in in_parts(spark, odd_root, str(root), 3):
        add()
        streams.run_fetch_activity_stream(spark, str(root), base)
        now = {tuple(r) for r in streams.read_fetch_activity(spark, base).where("closed").drop("closed").collect()}
        assert set(closed) <= now
        closed = now
    got = streams.read_fetch_activity(spark, base).collect()
    rows = Tables(spark, odd_root).snapshots.collect()
    hours = {}
    for r in rows:
        n = hours.setdefault((r.source, r.fetched_at.replace(minute=0, second=0, microsecond=0)), [0, 0])
        n[0] += 1
        n[1] += (r.status or 0) >= 400
    assert {(r.source, r.window_start): [r.snapshots, r.errors] for r in got} == hours and len(got) == len(hours)
    newest = max(r.fetched_at for r in rows)
    assert {r.window_start for r in got if r.closed} == {
        start for _, start in hours if start + datetime.timedelta(hours=1, days=11) <= newest}


def test_built_catalogs_equal_the_refresh_after_restarts(spark, odd_root, tmp_path):
    root, base = tmp_path / "tables", str(tmp_path / "out")
    root.mkdir()
    for add in in_parts(spark, odd_root, str(root), 2):
        add()
        streams.run_catalog_build_stream(spark, str(root), base)
    want, _ = refresh.refresh_catalogs(Tables(spark, odd_root), ("web", "api"))
    columns = ["source", "crawl_id", "pos", "id", "name"]
    rows = lambda df: sorted(map(repr, df.select(columns).collect()))
    assert rows(streams.read_built_catalogs(spark, base)) == rows(want)


def test_a_batch_reads_only_the_days_of_its_crawls(spark, odd_root, tmp_path):
    tables = Tables(spark, odd_root)
    arrived = str(tmp_path / "arrived")
    streams.store_arrived(tables.snapshots, tables.crawls, f"{arrived}/batch_id=0")
    starts = {r.crawl_id: r.started_at.date() for r in tables.crawls.collect()}
    pages = tables.snapshots.where("crawl_id IS NOT NULL").select("snapshot_id", "crawl_id").collect()
    one = next(p.crawl_id for p in pages if p.crawl_id in starts)
    seen = streams.ArrivedTables(spark, odd_root, arrived, spark.createDataFrame([(one,)], "crawl_id long")).snapshots
    assert seen.columns == tables.snapshots.columns
    assert {r.snapshot_id for r in seen.collect()} == {p.snapshot_id for p in pages if starts.get(p.crawl_id, starts[one]) == starts[one]}


def test_small_files_share_a_batch(spark, odd_root, tmp_path):
    root, base = tmp_path / "tables", tmp_path / "out"
    for name in ("directory_items", "catalog_files"):
        getattr(Tables(spark, odd_root), name).repartition(4).write.parquet(str(root / f"{name}.parquet"))
    streams.run_directory_export_stream(spark, str(root), str(base))
    streams.run_tag_vocabulary_stream(spark, str(root), str(base / "tags"))
    assert len(os.listdir(base / "items")) == len(os.listdir(base / "quarantine")) == 1
    assert len([f for f in os.listdir(base / "tags" / "checkpoint" / "commits") if f.isdigit()]) == 1
    lines = Tables(spark, odd_root).directory_items
    items = spark.read.parquet(str(base / "items"))
    assert items.count() == lines.select("row_id").distinct().count()
    assert spark.read.parquet(str(base / "quarantine")).count() == items.where("NOT parsed").count()


def test_pages_of_a_day_share_a_file(spark, tmp_path):
    day = datetime.datetime(2026, 3, 1, 12)
    pages = spark.createDataFrame([(i, i % 2, "stratus", "section_cards", 1, "u", 200, day, day, "text/html", "x") for i in range(40)],
                                  SCHEMAS["snapshots"]).repartition(8)
    crawls = spark.createDataFrame([(i, day + datetime.timedelta(days=i)) for i in range(2)], "crawl_id long, started_at timestamp")
    streams.store_arrived(pages, crawls, str(tmp_path / "arrived"))
    files = [f for _, _, names in os.walk(tmp_path / "arrived") for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 + 4  # one for each day, and one more for each border between the 4 tasks


def test_only_batches_with_pages_of_the_crawls_are_read(spark, odd_root, tmp_path):
    tables, arrived = Tables(spark, odd_root), str(tmp_path / "arrived")
    for batch in range(2):
        streams.store_arrived(tables.snapshots, tables.crawls, f"{arrived}/batch_id={batch}")
    seen = streams.ArrivedTables(spark, odd_root, arrived, tables.crawls.select("crawl_id"), [1]).snapshots
    assert seen.count() == tables.snapshots.where("crawl_id IS NOT NULL").count()
