"""Every named job over the odd sample tables: it runs, and its key holds.

The odd tables repeat rows and keys and leave fields null where the stored
data allows it. Each job must still give one row per key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalogsmith.plans import jobs, refresh, reports
from catalogsmith.session import bounded_broadcast
from catalogsmith.sources import config as C
from catalogsmith.sources.tables import Tables
from catalogsmith.streaming import streams

SP = ["snapshot_id", "pos"]
KEYED_JOBS = [
    (jobs.exclude_categories, SP),
    (jobs.drop_incomplete_listings, ["snapshot_id", "rule"]),
    (jobs.derive_directory_categories, ["row_id"]),
    (jobs.build_service_tags, ["row_id"]),
    (jobs.assemble_records, ["row_id"]),
    (jobs.override_keys, SP),
    (jobs.rename_categories, SP),
    (jobs.enrich_summaries, SP),
    (jobs.exclude_products, ["snapshot_id", "card_no"]),
    (jobs.merge_listings, ["crawl_id", "key"]),
    (jobs.merge_listings_distinct, ["crawl_id", "key"]),
    (jobs.dedup_last_wins, ["crawl_id", "id"]),
    (jobs.sort_catalog, ["path", "pos"]),
    (jobs.union_catalogs, ["path", "idx"]),
    (jobs.validate_catalog_schema, ["file_id", "idx", "profile", "rule", "path"]),
    (jobs.validate_service_tags, ["file_id", "idx", "check"]),
    (jobs.current_catalog_files, ["path"]),
    (jobs.keys_from_names, ["row_id"]),
    (jobs.keys_from_headlines, SP),
    (jobs.keys_from_labels, SP),
    (jobs.keys_from_urls, SP),
    (jobs.keys_from_hrefs, SP),
    (jobs.html_to_text, ["row_id"]),
    (jobs.collapse_whitespace, SP + ["field"]),
    (jobs.clean_names, SP),
    (jobs.clean_summaries, SP),
    (jobs.absolutize_urls, SP),
    (jobs.strip_tracking, ["row_id"]),
    (jobs.read_catalog_files, ["file_id", "idx"]),
    (jobs.extract_directory_items, ["snapshot_id", "item_pos"]),
    (jobs.extract_section_cards, SP),
    (jobs.extract_sibling_cards, SP),
    (jobs.extract_grouped_lists, SP),
    (jobs.extract_grid_cards, SP),
    (jobs.filter_directory_items, ["row_id"]),
    (jobs.top_directory_items, ["crawl_id", "rank"]),
    (jobs.catalog_from_directory, ["crawl_id", "pos"]),
    (jobs.catalog_from_directory_export, ["crawl_id", "pos"]),
    (jobs.catalog_from_section_cards, ["crawl_id", "pos"]),
    (jobs.catalog_from_sibling_cards, ["crawl_id", "pos"]),
    (jobs.catalog_from_grouped_lists, ["crawl_id", "pos"]),
    (jobs.catalog_from_grid_cards, ["crawl_id", "pos"]),
    (jobs.ingest_snapshots, ["snapshot_id"]),
    (jobs.ingest_directory_export, ["row_id"]),
    (jobs.category_tag_mismatch, ["file_id", "idx"]),
    (jobs.catalog_completeness, ["path"]),
    (refresh.refresh_all_catalogs, ["source", "pos"]),
    (refresh.tag_vocabulary_refresh, ["tag"]),
    (reports.approx_distinct_products_per_crawl, ["crawl_id"]),
    (reports.approx_page_size_quantiles, ["layout"]),
    (reports.hot_products_in_feed, ["product_name"]),
    (reports.crawl_health_report, ["crawl_id"]),
    (reports.lookup_hits, ["lookup_id"]),
    (reports.directory_export_quality, ["crawl_id"]),
    (streams.stream_directory_export, ["row_id"]),
    (streams.stream_fetch_activity, ["source", "window_start"]),
    (streams.stream_tag_vocabulary, ["tag"]),
]


@pytest.mark.parametrize("job,key", KEYED_JOBS, ids=[j.__name__ for j, _ in KEYED_JOBS])
def test_job_key_is_unique_and_filled(spark, odd_root, job, key):
    df = job(spark, odd_root)
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct(*key)).alias("keys"),
                   F.count_if(F.exists(F.array(*[F.col(k).isNull() for k in key]),
                                       lambda b: b)).alias("null_keys")).first()
    assert stats.rows == stats.keys
    assert not stats.null_keys


def test_catalog_positions_are_dense(spark, odd_root):
    df = jobs.catalog_from_section_cards(spark, odd_root)
    bad = df.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("lo"),
                                     F.max("pos").alias("hi")).where(
        (F.col("lo") != 1) | (F.col("hi") != F.col("n")))
    assert bad.count() == 0


def test_lookup_tables_with_equal_plans_keep_their_own_names(spark, odd_root):
    lk = Tables(spark, odd_root).lookups
    a = bounded_broadcast(C.keyed_lookup(lk, "summary").select(F.col("lookup_key").alias("x")))
    b = bounded_broadcast(C.keyed_lookup(lk, "summary").select(F.col("lookup_key").alias("y")))
    assert a.columns == ["x"] and b.columns == ["y"]


PLAN_JOBS = [jobs.catalog_from_directory, jobs.catalog_from_directory_export,
             jobs.catalog_from_section_cards, reports.hot_products_in_feed, reports.lookup_hits]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_have_no_nested_loop_or_row_python(spark, odd_root, job):
    plan = job(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
    for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert operator not in plan
