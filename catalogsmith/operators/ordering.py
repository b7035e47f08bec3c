"""Global ordering helpers that never funnel all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogsmith.session import cut_lineage, scratch_path, task_count

# monotonically_increasing_id holds the partition above this many bits and the row in it below.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order: str, name: str = "row") -> DataFrame:
    """Add each row's 0-based position in ascending order of the columns ``order``.

    Rows are range-partitioned and sorted, then written to the checkpoint
    folder together with their range and their place in it, so that counting
    the ranges and numbering the rows read the same ranges. One count per
    range gives each range its offset. Rows equal in ``order`` get
    consecutive numbers in no particular order; nulls come first. ``df`` is
    read twice, once to choose the ranges.
    """
    placed = cut_lineage(
        df.repartitionByRange(task_count(df.sparkSession), *order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    part = F.shiftright("_place", _ROW_BITS)
    local = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")  # one row per range
        .withColumn(name, F.col("_offset") + local)
        .drop("_part", "_offset", "_place")
    )


def number_in_groups(df: DataFrame, group: str, *order: str, name: str = "row") -> DataFrame:
    """Add each row's 0-based position within its ``group``, in ascending order of the columns ``order``.

    A group of any size is spread over many tasks: all rows are numbered as by
    ``number_rows``, and the first number of each group is taken off. Rows with a
    null group form one group. ``df`` is read twice.
    """
    numbered = number_rows(df, group, *order, name="_n")
    first = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_n").alias("_first"))
    return numbered.join(first, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        name, (F.col("_n") - F.col("_first")).cast("int")).drop("_n", "_group", "_first")


def tell_rows_apart(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row that ascends with doc_id, null last.

    Where every row has a doc_id of its own, that is the number. Otherwise the
    rows are sorted, numbered and stored, so that all later reads see the same
    numbers; rows that share a doc_id follow each other in order of a text hash.
    """
    if "_row" in docs.columns:
        raise ValueError("column '_row' would be overwritten; rename it first")
    own = F.col("doc_id").cast("long")
    if docs.groupBy(own.alias("own")).agg(F.count(F.lit(1)).alias("n")).where("own is null or n > 1").isEmpty():
        return docs.withColumn("_row", own)
    order = [own.asc_nulls_last(), F.xxhash64("text").asc()]
    path = scratch_path(docs.sparkSession, "rows")
    docs.repartitionByRange(task_count(docs.sparkSession), *order).sortWithinPartitions(*order).withColumn(
        "_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def global_rank(df: DataFrame, col: str, name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ascending ``col`` order.

    ``col`` must be unique, as for a vocabulary of distinct values. The input
    is written to the checkpoint folder first, because numbering reads it
    twice and should not rebuild whatever produced it.
    """
    return number_rows(cut_lineage(df), col, name=name).withColumn(name, (F.col(name) + 1).cast("int"))
