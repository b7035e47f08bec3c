"""Releases that change as a whole, and the history of catalog records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from catalogsmith.plans import history, refresh, release
from catalogsmith.session import published_path
from catalogsmith.sources.releases import Releases
from catalogsmith.sources.tables import Tables

FILES = "file_id long, path string, platform string, kind string, written_at string, body string"


def versions(spark, *rows):
    """Catalog files made up for the test from (file_id, path, day, records or body)."""
    return spark.createDataFrame(
        [(i, path, None, "catalog", f"2026-01-{day:02d} 00:00:00", body if body is None or isinstance(body, str) else json.dumps(body))
         for i, path, day, body in rows], FILES).withColumn("written_at", F.to_timestamp("written_at"))


def fresh(spark, *rows):
    return spark.createDataFrame([(*r, None, None, None, None, [f"{r[0]}/platform"]) for r in rows],
                                 "source string, crawl_id long, pos int, id string, " + release.RELEASE_SCHEMA.split("id string, ")[1])


def test_release_takes_fresh_catalogs_and_the_last_readable_files(spark, tmp_path):
    files = versions(
        spark, (1, "data/a.json", 1, [{"id": "old"}]),
        (2, "data/b.json", 1, [{"id": "b1"}, {"id": "b1"}]), (3, "data/b.json", 3, None), (4, "data/b.json", 2, '[{"id": "cut'),
        (5, "data/c.json", 1, "{}"), (6, "custom-services/a.json", 1, [{"id": "x"}]), (7, "data/d.json", 2, [{"id": "d1"}]), (8, "data/d.json", 4, []))
    rows, passed = release.release_records(fresh(spark, ("a", 9, 1, "a1"), ("a", 9, 2, "a0")), files)
    assert sorted(map(tuple, passed.collect())) == [
        ("data/b.json", 3, "missing"), ("data/b.json", 4, "unparsable"), ("data/c.json", 5, "unparsable")]
    places = Releases(spark, str(tmp_path))
    assert places.current() is None
    folder = release.write_release(rows, places)
    assert places.current() == folder
    got = release.read_release(spark, folder).select("path", "idx", "crawl_id", "file_id", "id").collect()
    assert sorted(map(tuple, got), key=repr) == [
        ("data/a.json", 0, 9, None, "a1"), ("data/a.json", 1, 9, None, "a0"), ("data/b.json", 0, None, 2, "b1"), ("data/b.json", 1, None, 2, "b1")]
    arrays = {r["source"]: json.loads(r["json"]) for r in refresh.read_catalog_json(spark, f"{folder}/json").collect()}
    assert [r["id"] for r in arrays["data/a.json"]] == ["a1", "a0"]
    assert [r.tag for r in spark.read.parquet(f"{folder}/tags").collect()] == ["a/platform"]


def test_a_stopped_release_leaves_the_one_before(spark, tmp_path):
    places = Releases(spark, str(tmp_path))
    first = places.write(lambda folder: spark.range(1).write.parquet(f"{folder}/one"))

    def stopped(folder):
        spark.range(2).write.parquet(f"{folder}/one")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        places.write(stopped)
    assert places.current() == first
    second = places.write(lambda folder: spark.range(3).write.parquet(f"{folder}/one"))
    assert Releases(spark, str(tmp_path)).current() == second


def test_release_of_all_catalogs_is_the_same_again(spark, odd_root):
    once, again = (sorted(map(repr, release.release_all_catalogs(spark, odd_root).collect())) for _ in range(2))
    assert once == again and once
    paths = {r.path for r in Tables(spark, odd_root).catalog_files.select("path").distinct().collect() if r.path.startswith("data/")}
    assert {r.path for r in release.release_all_catalogs(spark, odd_root).select("path").distinct().collect()} <= paths | {
        f"data/{s.source}.json" for s in Tables(spark, odd_root).crawls.select("source").distinct().collect()}


def test_refresh_publishes_at_one_place_and_keeps_sources_without_rows(spark, odd_root):
    place = published_path(spark, odd_root, "catalogs")
    refresh.publish_catalogs(fresh(spark, ("007", 1, 1, "kept")), place)
    for _ in range(2):
        rows = refresh.refresh_all_catalogs(spark, odd_root)
        published = refresh.read_published(spark, place)
        assert [tuple(r) for r in published.where("source = '007'").select("source", "id").collect()] == [("007", "kept")]
        got = published.join(rows.select("source").distinct(), "source").select("source", "pos", "id").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, rows.select("source", "pos", "id").collect()), key=repr)
    tags = {r.tag for r in spark.read.parquet(published_path(spark, odd_root, "tags")).collect()}
    assert tags == {x for r in published.collect() for x in r.tags or ()}


def test_a_place_without_catalogs_can_be_read(spark, tmp_path):
    refresh.release(fresh(spark), str(tmp_path / "c"), str(tmp_path / "t"))
    refresh.write_catalog_json(fresh(spark), str(tmp_path / "j"))
    assert refresh.read_published(spark, str(tmp_path / "c")).count() == 0
    assert refresh.read_catalog_json(spark, str(tmp_path / "j")).count() == 0


def test_crawls_without_rows_are_listed(spark):
    crawls = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "source string, crawl_id long")
    failed = spark.createDataFrame([(1, True, "defect"), (3, False, None)], "crawl_id long, failed boolean, reason string")
    got = refresh.without_rows(crawls, crawls.where("crawl_id = 2"), failed)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "defect"), ("b", 3, "no_rows")]


def test_spells_follow_the_records_through_all_versions(spark):
    one, two = {"id": "x", "name": "One"}, {"id": "x", "name": "Two", "tags": ["t"]}
    files = versions(
        spark, (1, "data/p.json", 1, [one, two, {"name": "no id"}]), (5, "data/p.json", 9, [one]), (3, "data/p.json", 3, "[{"), (2, "data/p.json", 2, [{"id": "y"}, one]),
        (6, "data/p.json", 4, [two]), (7, "data/p.json", 4, []), (8, "data/q.json", 4, [one]), (9, "data/p.json", 5, [one]))
    spells = history.record_spells(files)
    got = [(r.path[5], r.id, r.file_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.name) for r in spells.collect()]
    assert sorted(got, key=repr) == sorted([
        ("p", "x", 1, 1, 4, "One"), ("p", "y", 2, 2, 4, None), ("p", "x", 6, 4, 4, "Two"), ("p", "x", 9, 5, None, "One"), ("q", "x", 8, 4, None, "One")], key=repr)
    then = history.catalog_at(spells, F.lit("2026-01-03").cast("timestamp")).select("path", "id").collect()
    assert sorted(map(tuple, then)) == [("data/p.json", "x"), ("data/p.json", "y")]


def test_history_gives_every_version_back(spark, odd_root):
    from catalogsmith.sources import catalog_files as CF

    files = Tables(spark, odd_root).catalog_files
    spells = history.catalog_record_history(spark, odd_root).collect()
    held = {}
    for r in CF.record_rows(CF.parse_versions(files)).orderBy("idx").collect():
        if r.id is not None:
            held.setdefault((r.path, r.file_id), {}).setdefault(r.id, (r.name, r.summary, r.url, r.categories, r.tags))
    last = {}
    for v in files.collect():  # of versions written at one time only the last is in force
        if v.body and v.body.startswith("[") and (v.path, v.file_id) in held:
            last[v.path, v.written_at] = max(last.get((v.path, v.written_at), 0), v.file_id)
    for (path, time), file_id in last.items():
        then = {r.id: (r.name, r.summary, r.url, r.categories, r.tags) for r in spells
                if r.path == path and r.valid_from <= time and (r.valid_to is None or r.valid_to > time)}
        assert then == held[path, file_id]
