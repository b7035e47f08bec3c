"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsmith.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b).

    ``component`` is the smallest node reachable. Each round first points the
    larger neighbours of every node at its smallest neighbour, then the node
    itself and its smaller ones (large-star and small-star), which shortens all
    paths at once: a chain of n links takes about log n rounds. Rounds go on
    until no link changes. Links with a null end are ignored.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("a is not null and b is not null").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.where("u != v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")).where("u != v"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        loops = edges.where("u = v")
        large = large.unionByName(loops).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.greatest("v", "m").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = cut_lineage(small.distinct())
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.hash("u", "v").cast("decimal(38,0)"))).first())
