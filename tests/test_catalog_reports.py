"""Category drift and catalog differences on small catalogs with known answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from catalogsmith.plans import catalogs, curated, matches, reports
from catalogsmith.plans.reports import catalog_diff, drifting_categories
from catalogsmith.session import cut_lineage
from catalogsmith.sources.tables import SCHEMAS, Tables, table_path

ROW = "source string, crawl_id long, started_at timestamp, id string, categories array<struct<id:string,name:string>>"
RECORD = ("source string, pos int, id string, name string, summary string, url string, "
          "categories array<struct<id:string,name:string>>, tags array<string>")


def test_category_drift(spark):
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [("s", 1, first, "a", [("c", "Old"), ("same", "x"), (None, "y")]), ("s", 1, first, "b", [("c", "Old"), ("same", None)]),
            ("s", 2, second, "a", [("c", "New"), ("same", None), ("same", "x")]), ("s", 2, second, None, [("c", None)]), ("s", 2, second, "z", None)]
    found = drifting_categories(spark.createDataFrame(rows, ROW)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("s", "c", "Old", first, first, 1, 2), ("s", "c", "New", second, second, 1, 1), ("s", "c", None, second, second, 1, 0)], key=repr)


def test_catalog_diff(spark):
    def record(source, pos, key, name="n", tags=("t",)):
        return (source, pos, key, name, None, "", [("c", "C")], list(tags))

    new = [record("s", 1, "same"), record("s", 2, "more"), record("s", 3, "renamed", "new", ()), record("s", 4, "same", "second copy"), record("s", 5, None)]
    old = [record("s", 1, "same"), record("s", 2, "renamed", "old"), record("s", 3, "gone"), record("unlisted", 1, "kept")]
    found = catalog_diff(spark.createDataFrame(new, RECORD), spark.createDataFrame(old, RECORD)).collect()
    assert sorted(map(tuple, found)) == [("s", "gone", "removed", []), ("s", "more", "added", []), ("s", "renamed", "changed", ["name", "tags"])]


@pytest.fixture
def feed_root(spark, tmp_path):
    """Tables made up for these tests: two exports that list one URL under two ids, and a curated record."""
    day = dt.datetime(2026, 1, 1)
    more = lambda name: {"productName": name, "productSummary": f"<p>{name}</p>", "productUrl": "https://x.test/a", "productCategory": "Data"}
    line = lambda name: json.dumps({"item": {"name": name, "directoryId": "d", "locale": "en", "additionalFields": more(name)}, "tags": []})
    settings = {"directory_id": "d", "locale": "en", "tag_prefix": "nimbus", "category_namespace": "c", "tracking_suffix": "?t", "item_limit": "9"}
    tables = {
        "crawls": [(i, "nimbus", "export", day + dt.timedelta(days=i), None, "ok", "", "en") for i in (1, 2)],
        "directory_items": [(1, 1, 1, 1, day, line("old")), (2, 2, 1, 1, day, line("new"))],
        "lookups": [(i, "nimbus", kind, "", value) for i, (kind, value) in enumerate(settings.items())],
        "catalog_files": [(1, "custom-services/nimbus.json", "nimbus", "curated", day, '[{"id": "nimbus/own", "name": "Own"}]')],
        "snapshots": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def test_rows_with_few_fields_are_the_same_rows(spark, feed_root):
    few = reports.catalog_rows(Tables(spark, feed_root), ["id", "url"])
    assert not {"name", "summary", "categories", "tags"} & {*few.columns}
    rows = lambda df: sorted(map(tuple, df.select("crawl_id", "pos", "id", "url", "origin").collect()))
    url = "https://x.test/a"
    assert rows(few) == rows(reports.catalog_rows(Tables(spark, feed_root))) == [
        (1, 1, "nimbus/old", url, "extracted"), (1, 2, "nimbus/own", None, "curated"),
        (2, 1, "nimbus/new", url, "extracted"), (2, 2, "nimbus/own", None, "curated")]


@pytest.mark.parametrize("query, ids", [(reports.service_lineage, ["new", "old", "own"]), (matches.retired_service_successors, ["old"]),
                                        (reports.service_presence_history, ["new", "old", "own"]), (curated.stale_curated_records, ["own"])])
def test_feed_records_are_stored_without_fields_that_nobody_reads(spark, feed_root, monkeypatch, query, ids):
    stored = []

    def store(df):
        stored.append({*df.columns})
        return cut_lineage(df)

    monkeypatch.setattr(catalogs, "cut_lineage", store)
    assert sorted(r.id for r in query(spark, feed_root).collect()) == [f"nimbus/{i}" for i in ids]
    records = [columns for columns in stored if {"row_id", "id"} <= columns]
    assert records and not any({"name", "summary", "categories", "tags"} & columns for columns in records)
