"""Checks of curated supplements by value, on records made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from catalogsmith.operators import quality
from catalogsmith.plans import curated
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources.tables import Tables

GOOD = {"id": "p/x", "name": "X", "categories": [{"id": "k", "name": "K"}], "tags": ["p/platform", "p/service/x", "p/category/k"]}


def violations(spark, records):
    files = spark.createDataFrame([(7, "custom-services/s.json", "curated", json.dumps(records), "s", "p")],
                                  "file_id long, path string, kind string, body string, source string, tag_prefix string")
    rows = CF.record_rows(CF.parse_versions(files), keep=("file_id", "source", "tag_prefix"))
    return sorted((r.idx, r.rule, r.path) for r in quality.supplement_violations(rows).collect())


def test_each_defect_of_a_supplement_record_has_a_row(spark):
    assert violations(spark, [
        GOOD, {**GOOD, "summary": None}, {**GOOD, "tags": []}, {**GOOD, "tags": ["p/platform", 5]}, {**GOOD, "categories": []},
        {**GOOD, "tags": ["q/platform", "p/service/x", "p/category/k"]}, 12, {"id": 4, "name": "X", "categories": {}}, {**GOOD, "extra": 1},
    ]) == sorted([
        (1, "type", "summary"), (2, "empty", "tags"), (3, "type", "tags[1]"), (3, "service_tag", "tags"), (3, "category_tag", "tags"),
        (4, "empty", "categories"), (5, "platform_tag", "tags"), (6, "type", ""), (7, "type", "id"), (7, "type", "categories"), (7, "required", "tags")])


def test_every_supplement_version_is_checked(spark, odd_root):
    got = curated.validate_curated_supplements(spark, odd_root).collect()
    files = {f.file_id: f for f in Tables(spark, odd_root).catalog_files.collect()}
    assert len(got) == len({(r.file_id, r.idx, r.rule, r.path) for r in got})
    assert all(files[r.file_id].path == f"custom-services/{r.source}.json" for r in got)

    def is_array(body):
        try:
            return isinstance(json.loads(body), list)
        except ValueError:
            return False

    sources = {r.source for r in Tables(spark, odd_root).lookups.select("source").distinct().collect()}
    assert {r.file_id for r in got if r.idx == -1} == {
        f.file_id for f in files.values() if f.path[16:-5] in sources and f.path.startswith("custom-services/") and f.body is not None and not is_array(f.body)}


def test_stale_records_are_those_that_nobody_lists_any_more(spark):
    kind = "source string, idx int, id string, name string, summary string, url string, categories array<struct<id:string,name:string>>, tags array<string>"
    table = lambda *rows: spark.createDataFrame([(s, i, key, name, None, None, None, None) for s, i, key, name in rows], kind)
    supplement = table(("a", 0, "new", "N"), ("a", 1, "gone", "G"), ("a", 2, "gone", "G"), ("a", 3, "published", "P"), ("a", 4, None, "-"),
                       ("a", 5, "copied", "C"), ("b", 0, "gone", "G"), ("c", 0, "x", "X"))
    published = table(("a", 0, "published", "Other"), ("a", 1, "copied", "Before"), ("b", 0, "gone", "Own"))
    crawls = spark.createDataFrame([(i, f"2026-01-0{i} 00:00:00") for i in (1, 2, 3)], "crawl_id long, started_at string").withColumn(
        "started_at", F.to_timestamp("started_at"))
    extracted = spark.createDataFrame([("a", 1, "gone"), ("a", 1, "new"), ("a", 2, "new"), ("b", 3, None)], "source string, crawl_id long, id string")
    got = curated.stale_records(supplement, supplement.union(table(("a", 5, "copied", "Before"))), published, extracted, crawls).collect()
    assert sorted((r.source, r.idx, r.id, r.last_extracted and r.last_extracted.day) for r in got) == [
        ("a", 1, "gone", 1), ("a", 2, "gone", 1), ("a", 5, "copied", None)]
