"""Lines of the directory feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalogsmith.sources import directory as D
from catalogsmith.sources.tables import SCHEMAS


# Lines made up for this test.
LINES = ['{"item": {"name": "a", "directoryId": "d", "additionalFields": {"productName": null, "productSummary": null, "productUrl": 7}}, '
         '"tags": [{"id": "t", "tagNamespaceId": "n", "name": "x"}]}',
         '{"item": {}}', '{"item": "a"}', '{"item": null}', '["item"]', '{"item": ', None]


def feed(spark):
    rows = [(i, 1, 1, i, None, line) for i, line in enumerate(LINES)]
    return D.parse_feed_lines(spark.createDataFrame(rows, SCHEMAS["directory_items"]))


def test_absent_members_differ_from_null_ones(spark):
    first, bare, *broken = feed(spark).orderBy("row_id").collect()
    assert (first.item_name, first.directory_id, first.locale, first.product_name, first.product_url) == ("a", "d", None, None, "7")
    assert first.has_name and first.has_product_name and first.has_product_url and not first.summary_absent
    assert [tuple(t) for t in first.tags] == [("t", "n", "x", None)]
    assert bare.parsed and bare.summary_absent and not (bare.has_name or bare.has_product_name or bare.has_product_url) and bare.tags == []
    assert all(not r.parsed and r.tags is None and r.has_name is None for r in broken)


def test_a_filter_does_not_parse_lines_again(spark):
    kept = feed(spark).where((F.col("directory_id") == "d") & F.col("locale").isNull() & F.col("has_name"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1 and kept.count() == 1
