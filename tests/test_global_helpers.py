"""Ranks, connected components, settings and deep markup: cases that small samples don't reach."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from catalogsmith.operators.graph import connected_components
from catalogsmith.operators.ordering import global_rank, number_in_groups, number_rows
from catalogsmith.plans.reports import lineage_groups
from catalogsmith.sources.catalog_files import read_catalog_files
from catalogsmith.sources.config import source_config
from catalogsmith.sources.tables import LOOKUPS, Tables


def test_ranks_of_a_large_vocabulary_are_unique(spark):
    n = 300_000
    words = spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("tag"), (F.col("id") % 7).alias("records"))
    ranked = global_rank(words.repartition(13), "tag")
    found = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count("rank")).first()
    assert tuple(found) == (1, n, n, n)
    pair = ranked.alias("a").join(ranked.alias("b"), F.col("a.rank") + 1 == F.col("b.rank"))
    assert pair.where("a.tag >= b.tag").count() == 0


def test_rows_with_equal_keys_get_numbers_of_their_own(spark):
    rows = spark.createDataFrame([(None,), (3,), (3,), (1,)], "k int")
    assert [r.k for r in number_rows(rows, "k").orderBy("row").collect()] == [None, 1, 3, 3]
    assert sorted(r.row for r in number_rows(rows, "k").collect()) == [0, 1, 2, 3]


def test_numbers_in_groups_are_dense_when_one_group_fills_many_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 1, F.col("id") % 7).when(F.col("id") % 10 > 1, 100).alias("g"), F.xxhash64("id").alias("k"))
    found = number_in_groups(rows.repartition(5), "g", "k")
    own = Window.partitionBy("g").orderBy("k")
    assert found.withColumn("want", F.row_number().over(own) - 1).where("row IS DISTINCT FROM want").count() == 0
    assert found.count() == 20_000 and found.where("g IS NULL").count() == 2_000
    hot = found.where("g = 100").select(F.spark_partition_id().alias("task")).distinct().count()
    assert hot > 1


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a int, b int")).collect()))
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_lineage_follows_a_chain_of_changed_ids(spark):
    rows = [("s", f"id{i:03}", f"u{i}") for i in range(130)] + [("s", f"id{i + 1:03}", f"u{i}") for i in range(130)]
    rows += [("other", "id001", "u1"), ("s", "alone", None)]
    found = lineage_groups(spark.createDataFrame(rows, "source string, id string, url string").distinct()).collect()
    groups = {(r.source, r.id): (r.lineage, r.members) for r in found}
    assert groups["s", "id130"] == ("id000", 131) and len(groups) == 133
    assert groups["other", "id001"] == ("id001", 1) and groups["s", "alone"] == ("alone", 1)


def test_settings_are_read_again_by_the_next_job(spark, tmp_path):
    for prefix in ("old", "new"):
        rows = spark.createDataFrame([(1, "stratus", "tag_prefix", "", prefix)], LOOKUPS)
        rows.write.mode("overwrite").parquet(str(tmp_path / "lookups.parquet"))
        assert source_config(Tables(spark, str(tmp_path)).lookups).first().tag_prefix == prefix


def test_ids_keep_their_digits(spark):
    body = '[{"id": 1.0}, {"id": 1e3}, {"id": "x"}, {"id": null}, {}, {"id": 12345678901234567890}]'
    files = spark.createDataFrame([(1, "data/a.json", "catalog", body)], "file_id long, path string, kind string, body string")
    records, _ = read_catalog_files(files)
    assert [r.id for r in records.orderBy("idx").collect()] == ["1.0", "1e3", "x", None, None, "12345678901234567890"]
