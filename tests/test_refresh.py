"""The refresh against a plain choice among all catalogs, and what jobs store and report."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from catalogsmith.plans import catalogs, jobs, refresh
from catalogsmith.sources.tables import Tables


def test_refresh_takes_the_newest_catalog_with_rows(spark, odd_root):
    tables = Tables(spark, odd_root)
    starts = {r.crawl_id: r.started_at for r in tables.crawls.collect()}
    every = catalogs.all_catalogs(tables)[0].select("source", "crawl_id", "pos", "id").collect()
    newest = {}
    for row in every:
        newest[row.source] = max(newest.get(row.source, (starts[row.crawl_id], row.crawl_id)), (starts[row.crawl_id], row.crawl_id))
    rows, failures = refresh.refresh_catalogs(tables)
    got = rows.select("source", "crawl_id", "pos", "id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        (tuple(r) for r in every if r.crawl_id == newest[r.source][1]), key=repr)
    tried_in_vain = {r.crawl_id for r in failures.collect()}
    assert not tried_in_vain & {r.crawl_id for r in every}


def test_many_failed_crawls_take_few_builds(spark, odd_root, monkeypatch):
    """Crawls and catalogs are made up: 40 fail at once, 20 have no rows, and the older ones are good."""
    tables = Tables(spark, odd_root)
    crawls = spark.range(1, 101).selectExpr("id AS crawl_id", "'ember' AS source", "'web' AS channel", "timestamp_seconds(id) AS started_at")
    built = []

    def build(t, jobs):
        built.append(sorted(r.crawl_id for r in t.crawls.select("crawl_id").collect()))
        good = t.crawls.where("crawl_id <= 40").selectExpr(
            "source", "crawl_id", "1 AS pos", "'x' AS id", "'X' AS name", "'' AS summary", "'' AS url",
            "CAST(NULL AS array<struct<id:string,name:string>>) AS categories", "array('t') AS tags")
        return good, t.crawls.selectExpr("crawl_id", "crawl_id = 41 AS failed", "IF(crawl_id = 41, 'defect', NULL) AS reason")

    monkeypatch.setattr(catalogs, "early_failures", lambda t: spark.range(61, 101).selectExpr("id AS crawl_id", "'no_pages' AS reason"))
    monkeypatch.setattr(catalogs, "all_catalogs", build)
    monkeypatch.setattr(Tables, "crawls", crawls)
    rows, failures = refresh.refresh_catalogs(tables)
    assert [r.crawl_id for r in rows.collect()] == [40]
    assert {r.crawl_id: r.reason for r in failures.collect()} == {
        i: "no_pages" if i > 60 else "defect" if i == 41 else "no_rows" for i in range(41, 101)}
    assert len(built) == 5 and built[0] == [60]


def test_release_twice_gives_the_same_output(spark, tmp_path):
    kind = ("source string, crawl_id long, pos int, id string, name string, summary string, url string, "
            "categories array<struct<id:string,name:string>>, tags array<string>")
    rows = spark.createDataFrame([("a", 1, 1, "a/x", "X", None, None, None, ["a/platform", "a/service/x"])], kind)
    places = str(tmp_path / "catalogs"), str(tmp_path / "tags")
    for _ in range(2):
        refresh.release(rows, *places)
        assert refresh.read_published(spark, places[0]).count() == 1
        assert [tuple(r) for r in spark.read.parquet(places[1]).orderBy("rank").collect()] == [("a/platform", 1), ("a/service/x", 2)]


def test_ingested_pages_are_split_and_complete(spark, odd_root):
    checked = jobs.ingest_snapshots(spark, odd_root)
    assert checked.count() == Tables(spark, odd_root).snapshots.count()
    assert checked.where(F.col("usable") != F.col("reason").isNull()).count() == 0
