"""Merging, deduplication, numbering and ranking against brute force.

Inputs are small rows built here, with the awkward cases on purpose: keys
repeated many times, ties in order, null ids and empty tag lists. Each
result is also checked not to depend on how the rows are partitioned.
"""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogsmith.operators import records as R
from catalogsmith.operators.ordering import global_rank
from catalogsmith.plans.refresh import vocabulary

LISTING = ("crawl_id long, seq struct<page_no:int,pos:int>, key string, name string, "
           "summary string, url string, category struct<id:string,name:string>")


def listings(spark, rows, parts):
    df = spark.createDataFrame(rows, LISTING)
    return df.repartition(parts) if parts else df


def brute_merge(rows, distinct):
    out = {}
    for crawl, seq, key, name, summary, url, cat in sorted(rows, key=lambda r: (r[0], r[1])):
        entry = out.setdefault((crawl, key), {"first": (name, summary, url), "cats": [],
                                              "n": 0, "seen": set()})
        entry["n"] += 1
        if distinct:
            if cat[0] in entry["seen"]:
                continue
            entry["seen"].add(cat[0])
        entry["cats"].append(cat)
    return {k: (v["first"], v["cats"], v["n"]) for k, v in out.items()}


def random_listings(seed, n):
    rng = random.Random(seed)
    rows, used = [], set()
    for _ in range(n):
        crawl = rng.choice([1, 2])
        seq = (rng.randint(1, 2), rng.randint(1, 60))
        if (crawl, seq) in used:
            continue
        used.add((crawl, seq))
        # One key takes most of the rows, as a hot product does.
        key = "hot" if rng.random() < 0.4 else rng.choice("abcde")
        cat = rng.choice(["c1", "c2", "c3"])
        rows.append((crawl, seq, key, f"n{seq}", None if rng.random() < 0.3 else "s",
                     f"u{seq}", (f"p/category/{cat}", cat.upper())))
    return rows


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([0, 1, 3]), st.booleans())
def test_merge_listings_matches_brute_force(spark, seed, parts, distinct):
    rows = random_listings(seed, 80)
    got = R.merge_listings(listings(spark, rows, parts), distinct_categories=distinct).collect()
    want = brute_merge(rows, distinct)
    assert len(got) == len(want)
    for r in got:
        first, cats, n = want[(r.crawl_id, r.key)]
        assert (r.name, r.summary, r.url) == first
        assert [tuple(c) for c in r.categories] == cats
        assert r.n_listings == n


def test_dedup_last_wins_keeps_whole_last_record(spark):
    rows = [(1, (1, 1), "e/a", "first", "s1"), (1, (3, 2), "e/a", "last", None),
            (1, (2, 9), "e/a", "middle", "s2"), (1, (1, 2), "e/b", "only", "s"),
            (2, (1, 1), "e/a", "other crawl", "x")]
    df = spark.createDataFrame(rows, "crawl_id long, seq struct<page_no:int,pos:int>, "
                                     "id string, name string, summary string")
    got = {(r.crawl_id, r.id): (r.name, r.summary, r.copies)
           for r in R.dedup_last_wins(df.repartition(3)).collect()}
    assert got == {(1, "e/a"): ("last", None, 3), (1, "e/b"): ("only", "s", 1),
                   (2, "e/a"): ("other crawl", "x", 1)}


def test_number_catalog_orders_by_id_then_origin_then_index(spark):
    rows = [(1, "b", "extracted", 0), (1, "a", "curated", 0), (1, "a", "extracted", 5),
            (1, None, "curated", 1), (1, "a", "extracted", 2), (1, "É", "extracted", 1),
            (1, "Z", "extracted", 3), (2, "a", "extracted", 0)]
    df = spark.createDataFrame(rows, "crawl_id long, id string, origin string, idx int")
    got = sorted((r.crawl_id, r.pos, r.id, r.origin, r.idx)
                 for r in R.number_catalog(df.repartition(4)).collect())
    assert got == [(1, 1, None, "curated", 1), (1, 2, "Z", "extracted", 3),
                   (1, 3, "a", "extracted", 2), (1, 4, "a", "extracted", 5),
                   (1, 5, "a", "curated", 0), (1, 6, "b", "extracted", 0),
                   (1, 7, "É", "extracted", 1), (2, 1, "a", "extracted", 0)]


def test_append_curated_keeps_both_copies(spark):
    ex = spark.createDataFrame([(1, (1, 2), "p/x", "X"), (1, (1, 1), "p/y", "Y")],
                               "crawl_id long, seq struct<page_no:int,pos:int>, id string, "
                               "name string").select(
        "crawl_id", "seq", *[F.col(c) if c in ("id", "name") else F.lit(None).alias(c)
                             for c in R.RECORD_FIELDS])
    cu = spark.createDataFrame([(1, 0, "p/x", "X curated")], "crawl_id long, idx int, id string, "
                                                              "name string").select(
        "crawl_id", "idx", *[F.col(c) if c in ("id", "name") else F.lit(None).alias(c)
                             for c in R.RECORD_FIELDS])
    got = sorted((r.origin, r.idx, r.id, r.name) for r in R.number_extracted(R.append_curated(ex, cu)).collect())
    assert got == [("curated", 0, "p/x", "X curated"), ("extracted", 0, "p/y", "Y"),
                   ("extracted", 1, "p/x", "X")]


@settings(max_examples=6, deadline=None)
@given(st.sets(st.text(st.sampled_from(list("aAbZ/é-_ 1")), max_size=6), max_size=60),
       st.sampled_from([1, 2, 5]))
def test_global_rank_is_code_point_order(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "tag string").repartition(parts)
    got = sorted((r.rank, r.tag) for r in global_rank(df, "tag").collect())
    want = list(enumerate(sorted(values, key=lambda s: s.encode("utf-8")), 1))
    assert got == want


def test_vocabulary_counts_records_once_and_skips_nulls(spark):
    rows = [(["p/platform", "p/service/a", "p/service/a"],), (None,), ([],),
            (["p/platform", None, "P/platform"],)]
    df = spark.createDataFrame(rows, "tags array<string>")
    got = [(r.tag, r.records, r.rank) for r in
           vocabulary(df, with_counts=True).orderBy("rank").collect()]
    assert got == [("P/platform", 1, 1), ("p/platform", 2, 2), ("p/service/a", 1, 3)]


def test_directory_categories_and_tags(spark):
    tags = [("GLOBAL#tech-category#b", "GLOBAL#tech-category", "Zeta Tools", "Zeta"),
            ("x", "GLOBAL#region", "eu", "EU"),
            ("GLOBAL#tech-category#a", "GLOBAL#tech-category", "Alpha, & Co", "Alpha")]
    schema = ("tags array<struct<id:string,namespace:string,name:string,description:string>>, "
              "product_category string")
    df = spark.createDataFrame([(tags, "Ignored"), ([], "Data Lakes"), ([], None)], schema)
    cats, defect = R.directory_categories(F.col("tags"), F.col("product_category"),
                                          F.lit("GLOBAL#tech-category"))
    out = df.select(cats.alias("c"), defect.alias("d")).collect()
    assert [tuple(c) for c in out[0].c] == [("alpha-and-co", "Alpha"), ("zeta-tools", "Zeta")]
    assert [tuple(c) for c in out[1].c] == [("data-lakes", "Data Lakes")]
    assert out[2].c is None and out[2].d
    tags_out = df.limit(1).select(R.directory_tags(
        F.lit("nimbus"), F.lit("Big Thing"), cats).alias("t")).first().t
    assert tags_out == ["nimbus/category/alpha-and-co", "nimbus/category/zeta-tools",
                        "nimbus/platform", "nimbus/service/big-thing"]
