"""Publishing catalogs and reading catalog file versions.

Sinks write to a new folder of the test and are read back. Catalog file
bodies are made up for the test and include the defects stored files have:
missing and cut-off bodies, numeric ids, absent and null fields, repeated
ids and escaped Unicode.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from catalogsmith.plans import refresh
from catalogsmith.sources import catalog_files as CF

PUBLISHED = ("source string, crawl_id long, pos int, id string, name string, summary string, "
             "url string, categories array<struct<id:string,name:string>>, tags array<string>")


def published(spark, rows):
    return spark.createDataFrame(rows, PUBLISHED)


def rec(source, pos, rid, name=None, tags=None):
    return (source, 7, pos, rid, name, None, None, [("c", "C")], tags)


def snapshot(spark, location):
    return sorted(tuple(r) for r in refresh.read_published(spark, location)
                  .select("source", "pos", "id", "name").collect())


def test_publish_replaces_only_sources_with_rows(spark, tmp_path):
    location = str(tmp_path / "catalogs")
    refresh.publish_catalogs(published(spark, [rec("a", 1, "a/x"), rec("a", 2, "a/y"),
                                               rec("b", 1, "b/z")]), location)
    refresh.publish_catalogs(published(spark, [rec("a", 1, "a/new")]), location)
    assert snapshot(spark, location) == [("a", 1, "a/new", None), ("b", 1, "b/z", None)]
    # Publishing the same rows again changes nothing and adds no copies.
    refresh.publish_catalogs(published(spark, [rec("a", 1, "a/new")]), location)
    assert snapshot(spark, location) == [("a", 1, "a/new", None), ("b", 1, "b/z", None)]


def test_catalog_json_is_one_array_per_source_in_order(spark, tmp_path):
    location = str(tmp_path / "json")
    rows = [rec("a", p, f"a/{p}", name=f"N{p}", tags=["a/platform"]) for p in (3, 1, 2)]
    rows.append(rec("b", 1, "b/1"))
    refresh.write_catalog_json(published(spark, rows).repartition(3), location)
    docs = {r.source: (r.records, json.loads(r.json))
            for r in refresh.read_catalog_json(spark, location).collect()}
    assert docs["a"][0] == 3
    assert [d["id"] for d in docs["a"][1]] == ["a/1", "a/2", "a/3"]
    assert list(docs["a"][1][0]) == ["id", "name", "categories", "tags"]
    assert docs["b"][1] == [{"id": "b/1", "categories": [{"id": "c", "name": "C"}]}]


def test_vocabulary_write_replaces_previous(spark, tmp_path):
    location = str(tmp_path / "vocab")
    old = spark.createDataFrame([("x", 1), ("y", 2)], "tag string, rank int")
    refresh.write_vocabulary(old, location)
    refresh.write_vocabulary(spark.createDataFrame([("z", 1)], "tag string, rank int"),
                             location)
    assert [tuple(r) for r in spark.read.parquet(location).collect()] == [("z", 1)]


FILES = "file_id long, path string, platform string, kind string, written_at timestamp, " \
        "body string"


def test_catalog_file_versions_keep_order_absence_and_duplicates(spark):
    good = json.dumps([
        {"id": "p/b", "name": "Bé", "summary": "", "categories": [{"id": "k"}],
         "tags": ["p/platform"], "owner": "x"},
        {"id": 12, "name": "Numeric id", "summary": None, "tags": []},
        {"id": "p/b", "name": " dup"},
    ], ensure_ascii=True)
    files = spark.createDataFrame([
        (1, "data/p.json", "p", "catalog", None, good),
        (2, "data/q.json", "q", "catalog", None, None),
        (3, "data/r.json", "r", "catalog", None, "[]"),
        (4, "data/s.json", "s", "catalog", None, '[{"id": "s/a", "na'),
    ], FILES).withColumn("written_at", F.current_timestamp())
    records, bad = CF.read_catalog_files(files)
    got = [(r.idx, r.id, r.name, r.summary, r.url, r.tags, r.has_tags, r.id_is_string)
           for r in records.orderBy("file_id", "idx").collect()]
    assert got == [
        (0, "p/b", "Bé", "", None, ["p/platform"], True, True),
        (1, "12", "Numeric id", None, None, [], True, False),
        (2, "p/b", " dup", None, None, None, False, True),
    ]
    cats = records.orderBy("idx").first().categories
    assert [tuple(c) for c in cats] == [("k", None)]
    assert sorted(tuple(r) for r in bad.collect()) == [(2, "data/q.json", "missing"),
                                                      (4, "data/s.json", "unparsable")]


def test_current_version_is_latest_write_then_larger_id(spark):
    files = spark.createDataFrame([
        (1, "data/p.json", "p", "catalog", "2026-01-01 00:00:00", "[]"),
        (5, "data/p.json", "p", "catalog", "2026-02-01 00:00:00", "[]"),
        (3, "data/p.json", "p", "catalog", "2026-02-01 00:00:00", "[]"),
        (2, "data/q.json", "q", "catalog", "2026-01-01 00:00:00", None),
    ], "file_id long, path string, platform string, kind string, written_at string, body string"
    ).withColumn("written_at", F.to_timestamp("written_at"))
    got = sorted((r.path, r.file_id, r.versions) for r in CF.current_versions(files).collect())
    assert got == [("data/p.json", 5, 3), ("data/q.json", 2, 1)]
