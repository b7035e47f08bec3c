"""Mine hard negatives for contrastive training: near misses with another label.

For each anchor, the rows of its own label with the highest scores are its
positives. A hard negative of a positive has another label and a score within a
window below the positive's. Both come from Fagin's threshold algorithm: one
sorted list of the candidates per dimension, read from the end that the sign of
the anchor's component favours. What a row not read yet can score at most falls
with every step, and the search stops once no such row can enter a result.

Anchors and candidates meet in blocks of bounded size, so memory doesn't depend
on the table. Each block returns a few rows per anchor, which are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.llm.words import prepare
from catalogsmith.session import cut_lineage, task_count

#: Vector components that a block of candidates and a block of anchors hold at most.
CANDIDATE_VALUES = 1 << 22
ANCHOR_VALUES = 1 << 19
#: Below this many rows, the lists of a block cost more than they save.
FEWEST_ROWS = 2048
#: Places of every list that are read first; each further step reads twice as many.
FIRST_STEP = 32
#: Integers up to here are exact as doubles.
EXACT = 1 << 53


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks)
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


class SortedLists:
    """Candidates with one list per dimension, sorted by the component there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.largest = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(np.float64) if self.largest < EXACT else vectors.astype(object)
        self.rising = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)

    def best(self, anchor: np.ndarray, windows: list[tuple[int | None, int | None]], k: int,
             allowed: np.ndarray) -> list[list[tuple[int, int]]]:
        """(id, score) of the ``k`` highest scores within each window, ties by smaller id.

        A window is a lowest and a highest score, both included; None is open.
        """
        if self.largest * int(np.abs(anchor).sum()) < EXACT:
            vectors, anchor = self.vectors, anchor.astype(np.float64)
        else:
            vectors, anchor = self.vectors.astype(object), anchor.astype(object)
        n = len(self.ids)
        used = np.flatnonzero(anchor != 0)
        used = used if len(used) else np.arange(min(1, len(anchor)))
        up, down = used[anchor[used] <= 0], used[anchor[used] > 0]
        unread = np.ones(n, bool)
        found = [(np.empty(0, np.int64), np.empty(0, vectors.dtype)) for _ in windows]
        searching, depth, step = set(range(len(windows))), 0, FIRST_STEP
        while searching and depth < n:
            end = min(depth + step, n)
            read = np.zeros(n, bool)
            read[self.rising[up, depth:end]] = True
            read[self.rising[down, n - end: n - depth]] = True
            new = np.flatnonzero(read & unread)
            unread[new] = False
            new = new[allowed[new]]
            scores = vectors[new] @ anchor
            limit = (vectors[self.rising[up, end - 1], up] * anchor[up]).sum() + (vectors[self.rising[down, n - end], down] * anchor[down]).sum()
            done = not unread.any()
            for w in list(searching):
                low, high = windows[w]
                fits = np.ones(len(new), bool) if low is None else scores >= low
                if high is not None:
                    fits &= scores <= high
                rows, values = found[w]
                if len(rows) == k:
                    fits &= scores >= values[-1]
                if fits.any():
                    rows, values = np.concatenate((rows, new[fits])), np.concatenate((values, scores[fits]))
                    order = np.lexsort((self.ids[rows], -values))[:k]
                    found[w] = rows, values = rows[order], values[order]
                floor = values[-1] if len(rows) == k else low
                if done or floor is not None and limit < floor:
                    searching.remove(w)
            depth, step = end, 2 * step
        return [[(int(self.ids[r]), int(s)) for r, s in zip(*x)] for x in found]


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchors`` says which rows are
    anchors. Components become integers, floor(scale * x), and a score is the inner
    product of two rows. An anchor's positives are the ``positives`` best other rows
    of its label. For each of them, the ``negatives`` best rows of other labels are
    returned whose score is ``low`` to ``high`` % of the positive's. Ties go to the
    smaller vec_id. Anchors without positives, and positives without a row in the
    window, are missing from the result.

    Rows with a null vec_id or label, or a vector that is null or has a null or
    non-finite component, take no part. Of rows that share a vec_id, the first by
    label and vector counts. A shorter vector is taken to end in zeros. A score
    that doesn't fit in 64 bits is an error.
    """
    spark = vectors.sparkSession
    prepare(spark)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), whole.alias("vector"), anchors.alias("anchor"))
    rows = cut_lineage(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    n, asked, width = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    room = max(CANDIDATE_VALUES // max(width, 1), 1)
    blocks = -(-n // min(max(-(-n // task_count(spark)), FEWEST_ROWS), room)) or 1
    sides = -(-asked // max(ANCHOR_VALUES // max(width, 1), 1)) or 1
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    placed = lambda df: df.withColumn("cell", F.col("side") * blocks + F.col("block")).drop("side", "block").repartition(blocks * sides, "cell").groupBy("cell")
    # Names of their own tell the two sides of a pair apart, which stem from one table.
    candidates = rows.select(F.col("id").alias("other_id"), F.col("label").alias("other_label"), F.col("vector").alias("other"),
                             part(blocks).alias("block")).withColumn("side", every(sides))

    def search(asking: DataFrame, find) -> DataFrame:
        """(anchor_id, positive_id, positive_score, id, score): what ``find`` returns in each pair of blocks."""

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            out = []
            if left.num_rows and right.num_rows:
                label = np.array(right.column("other_label").to_pylist(), object)
                out = list(find(left, matrix(left.column("vector"), width), right.column("other_id").to_numpy(), matrix(right.column("other"), width), label))
            return pa.table([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 5)], ["anchor_id", "positive_id", "positive_score", "id", "score"])

        asking = asking.withColumn("side", part(sides)).withColumn("block", every(blocks))
        return placed(asking).cogroup(placed(candidates)).applyInArrow(
            meet, "anchor_id long, positive_id long, positive_score long, id long, score long")

    def same_label(left, anchor, ids, vectors, label):
        lists = {}
        for a, own, vector in zip(left.column("id").to_pylist(), left.column("label").to_pylist(), anchor):
            if own not in lists:
                lists[own] = SortedLists(ids[label == own], vectors[label == own])
            for found, score in lists[own].best(vector, [(None, None)], positives, lists[own].ids != a)[0]:
                yield a, None, None, found, score

    def other_labels(left, anchor, ids, vectors, label):
        lists, others = SortedLists(ids, vectors), {}
        for a, own, given, vector in zip(*(left.column(x).to_pylist() for x in ("id", "label", "positives")), anchor):
            if own not in others:
                others[own] = label != own
            windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in given]
            for p, found in zip(given, lists.best(vector, windows, negatives, others[own])):
                for other, score in found:
                    yield a, p["id"], p["score"], other, score

    def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = rows.where("anchor").select("id", "label", "vector")
    best = ranked(search(asking, same_label), positives, "anchor_id")
    given = cut_lineage(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = ranked(search(asking.join(given, "id"), other_labels), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
