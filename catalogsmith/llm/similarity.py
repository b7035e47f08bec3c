"""Group documents whose word n-grams overlap, by an exact Jaccard join.

Two documents with a similarity of at least t share one of their rarest
shingles, so the inverted lists of those alone bring similar documents
together. All documents of a list meet under its smallest member, and
in each such group a T-occurrence search finds who is similar to whom:
DivideSkip merges a document's short lists, leaves out its longest ones, and
looks up the few candidates in those by binary search. Large groups are
searched block against block, and only the links that join two groups of
documents leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import WHITE_SPACE, HashFilter, chunks, mix, prepare, words_of
from catalogsmith.operators.graph import connected_components
from catalogsmith.operators.ordering import tell_rows_apart
from catalogsmith.session import cut_lineage

#: Counters for word frequencies. Words share them; what counts is that common words stand out.
COUNTERS = 1 << 16
#: Shingles of the documents that one block of a group may hold.
BLOCK = 300_000
#: For every so many shingles of a set, one more of its rarest ones is listed and must be shared.
EXTRA = 20
#: Stands for a null doc_id: the largest number, so that it never names a group.
NO_ID = (1 << 63) - 1


def word_counters(docs: DataFrame) -> np.ndarray:
    """How many words of the corpus fall on each of a fixed number of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), WHITE_SPACE).hashes
            total += np.bincount((words & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    rows = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[rows["counter"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def shingle_sets(texts: pa.Array, size: int, counters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, bounds): each text's distinct shingles, sorted; text i has bounds[i] to bounds[i + 1].

    With ``counters`` shingles sort by the frequency of their rarest word, rarest first.
    """
    words = words_of(texts, WHITE_SPACE)
    hashes, text, at = words.shingles(size)
    if counters is not None and len(hashes):
        level = (np.log2(counters + 1) * 4).astype(np.uint64)[(words.hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]
        start, last = words.first[:-1][text] + at, words.first[1:][text] - 1
        rarest = np.min([level[np.minimum(start + k, last)] for k in range(size)], axis=0)
        hashes = rarest << np.uint64(56) | hashes >> np.uint64(8)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One value per set, equal for equal sets."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)))
    return mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def rare_shingles(docs: DataFrame, size: int, percent: int, counters: np.ndarray) -> DataFrame:
    """(id, n, signature, rare) per document: size and hash of its shingle set, and the rarest shingles.

    A similar document must hold at least ``percent`` of the set, so it holds
    1 + n / EXTRA or more of the rarest ones listed. Signature is null without words.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            shingles, at = shingle_sets(part.column("text"), size, counters)
            n = np.diff(at)
            keep = np.minimum(n, n - (percent * n + 99) // 100 + 1 + n // EXTRA)
            ends = np.concatenate(([0], np.cumsum(keep)))
            rare = shingles[np.arange(ends[-1]) + np.repeat(at[:-1] - ends[:-1], keep)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n), pa.array(signatures(shingles, at), mask=n == 0),
                 pa.ListArray.from_arrays(ends.astype(np.int32), rare)], ["id", "n", "signature", "rare"])

    return docs.mapInArrow(read, "id long, n long, signature long, rare array<long>")


def search(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets with a Jaccard similarity of ``percent`` or more.

    Only a link that joins two components is returned.
    """
    size = np.array([len(s) for s in sets])
    number = np.repeat(np.arange(len(sets)), size)
    _, item, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = number[np.argsort(item, kind="stable")]  # the inverted lists, one after the other
    begin = np.cumsum(length) - length
    bounds = np.concatenate(([0], np.cumsum(size)))
    component = np.arange(len(sets))
    links = []
    for q in range(len(sets)):
        own = item[bounds[q]: bounds[q + 1]]
        own = own[length[own] > 1]
        need = -(-percent * size[q] // 100)
        if len(own) < need:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        # Skip as many long lists as possible: who reaches the overlap is on one of the others.
        short, long = own[: len(own) - need + 1], own[len(own) - need + 1:]
        # A stable sort of joined sorted lists merges them.
        merged = np.sort(np.concatenate([lists[begin[x]: begin[x] + length[x]] for x in short]), kind="stable")
        found, hits = np.unique(merged, return_counts=True)
        fits = (component[found] != component[q]) & (100 * size[found] >= percent * size[q]) & (100 * size[q] >= percent * size[found])
        found, hits = found[fits], hits[fits]
        overlap = -(-percent * (size[found] + size[q]) // (100 + percent))
        for k, x in enumerate(long):
            alive = hits + len(long) - k >= overlap
            if not alive.all():
                found, hits, overlap = found[alive], hits[alive], overlap[alive]
            if not len(found):
                break
            postings = lists[begin[x]: begin[x] + length[x]]
            place = np.searchsorted(postings, found)
            hits = hits + (postings[np.minimum(place, len(postings) - 1)] == found)
        for other in found[hits >= overlap]:
            if component[other] != component[q]:
                links.append((q, int(other)))
                component[component == component[other]] = component[q]
    return links


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` %; component_id is the smallest doc_id
    reachable by links. A text with fewer words is one shingle; null, empty and
    blank texts are linked with nothing. Rows that share a doc_id are compared
    each for itself, and a null doc_id names no group. Case is folded for A-Z only.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    counters = word_counters(docs)
    read = cut_lineage(rare_shingles(docs, size, percent, counters))
    postings = read.where("signature is not null").select("signature", F.explode("rare").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("signature").alias("pivot"), F.max("signature").alias("top"))
    met = cut_lineage(postings.join(shared.where("pivot < top"), "shingle").groupBy("pivot", "signature").agg(
        F.count(F.lit(1)).alias("shared")))
    # One document stands for all with the same set; each of those listed the same shingles.
    sets = read.groupBy("signature").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"))
    fewest = 1 + F.floor(F.floor(percent * F.col("n") / 100) / EXTRA)  # of a partner of the smallest size
    chosen = cut_lineage(met.groupBy("signature").agg(F.sum("shared").alias("shared")).join(sets, "signature")
                         .where(F.col("shared") >= fewest * F.col("copies")).select("signature", "id", "n"))
    members = met.join(chosen, "signature").select("pivot", "signature", "n")

    blocks = members.groupBy("pivot").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("signature"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "pivot").withColumn("own", own).select(
        "pivot", "signature", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("pivot", "signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    # The filter keeps the texts of other documents out of the shuffle.
    wanted = HashFilter(chosen, "id")

    def only_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            ids = part.column("id").fill_null(0).to_numpy(zero_copy_only=False)
            part = part.filter(pa.array(wanted(ids)))
            if part.num_rows:
                own = signatures(*shingle_sets(part.column("text"), size, counters))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own)], ["id", "text", "signature"])

    texts = docs.mapInArrow(only_wanted, "id long, text string, signature long").join(chosen.select("id", "signature"), ["id", "signature"])

    def link(group: pa.Table) -> pa.Table:
        signature, sets = group.column("signature").to_pylist(), []
        for part in chunks(group.to_batches(), "text"):
            shingles, at = shingle_sets(part.column("text"), size)
            sets += np.split(shingles, at[1:-1])
        links = search(sets, percent) if len(sets) > 1 else []
        return pa.table({"a": pa.array([signature[i] for i, _ in links], pa.int64()),
                         "b": pa.array([signature[j] for _, j in links], pa.int64())})

    links = placed.join(texts.select("signature", "text"), "signature").groupBy("pivot", "i", "j").applyInArrow(link, "a long, b long")
    joined = connected_components(links).withColumnsRenamed({"node": "signature"})
    grouped = read.select("id", "n", "signature").join(joined, "signature", "left").withColumn(
        "component", F.coalesce("component", "signature"))
    # Apart from the grouping, the join can split a component with many documents.
    smallest = cut_lineage(grouped.groupBy("component").agg(F.min("id").alias("component_id")).where("component is not null"))
    known = lambda column: F.nullif(column, F.lit(NO_ID))
    return grouped.join(smallest, "component", "left").select(
        known(F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"),
        known(F.coalesce("component_id", "id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of similar texts: the smallest doc_id, null last.

    Rows are told apart even if they share a doc_id or have none.
    """
    rows = tell_rows_apart(docs)
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    others = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90)
