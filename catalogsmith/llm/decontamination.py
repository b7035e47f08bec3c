"""Find documents that hold passages of benchmark items.

An item is cut into windows of 13 consecutive words, and a document that holds
all words of a window in order is contaminated there. This is a set join with
full containment: every shingle of a window must occur, so joining on its
rarest one alone (a prefix of length one in rarity order) misses nothing. The
words around each match are then compared with the window at the only place
where it can stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import NOT_ALPHANUMERIC, HashFilter, chunks, prepare, words_of
from catalogsmith.operators.ordering import tell_rows_apart
from catalogsmith.session import cut_lineage

WINDOW = 13
SHINGLE = 3
#: A document is contaminated if at least one word in this many is hit.
ONE_WORD_IN = 20


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(words, shingles, items): each distinct window with its shingles in order and its item ids.

    An item with fewer words than a window, but not none, is one window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), NOT_ALPHANUMERIC)
            hashes, text, _ = words.shingles(SHINGLE)
            shingles = np.split(hashes.view(np.int64), np.searchsorted(text, np.arange(1, part.num_rows)))
            rows = []
            for item, a, b, own in zip(part.column("item").to_pylist(), words.first, words.first[1:], shingles):
                for i in range(max(b - a - window, 0) + 1 if b > a else 0):
                    run = words.hashes[a + i: min(a + i + window, b)].view(np.int64)
                    rows.append((item, run, own[i: i + max(len(run) - SHINGLE, 0) + 1]))
            if rows:
                kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["item", "words", "shingles"])

    found = items.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        cut, "item string, words array<long>, shingles array<long>")
    return found.groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))


def shingle_counts(docs: DataFrame, wanted: HashFilter, sizes: list[int]) -> DataFrame:
    """(shingle, n): how often the documents hold each shingle that ``wanted`` lets pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), NOT_ALPHANUMERIC)
            for size in sizes:
                hashes = words.shingles(size)[0]
                found, n = np.unique(hashes[wanted(hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))],
                                                 ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_rarest(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(shingle, offset, words, items): each window by its rarest shingle and where that stands in it.

    Windows with a shingle that no document holds are gone: they occur nowhere.
    """
    single = windows.select("words", "items", F.size("shingles").alias("size"),
                            F.posexplode("shingles").alias("offset", "shingle"))
    best = single.join(counts, "shingle").groupBy("words").agg(
        F.min(F.struct("n", "offset", "shingle")).alias("best"), F.count(F.lit(1)).alias("present"),
        F.first("size").alias("size"), F.first("items").alias("items"))
    return best.where("present = size").select("best.shingle", "best.offset", "words", "items")


def scan_documents(docs: DataFrame, keys: HashFilter, sizes: list[int], window: int) -> DataFrame:
    """(doc_id, n_words, hits): per document its places of possible keys, each with the words around it.

    ``around`` holds the hashes of ``window`` - 1 words before the place, the word
    there and as many after it; 0 stands for no word.
    """
    kind = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("around", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), NOT_ALPHANUMERIC)
            found = []
            for size in sizes:
                hashes, text, at = words.shingles(size)
                found.append([x[keys(hashes)] for x in (hashes, text, at)])
            hashes, text, at = map(np.concatenate, zip(*found))
            order = np.argsort(text, kind="stable")
            hashes, text, at = hashes[order], text[order], at[order]
            near = (words.first[:-1][text] + at)[:, None] + np.arange(1 - window, window)
            inside = (near >= words.first[:-1][text][:, None]) & (near < words.first[1:][text][:, None])
            around = np.where(inside, words.hashes[np.where(inside, near, 0)] if len(near) else 0, 0).astype(np.uint64)
            ends = np.arange(len(at) + 1, dtype=np.int32) * (2 * window - 1)
            hits = pa.StructArray.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32)),
                 pa.ListArray.from_arrays(ends, around.ravel().view(np.int64))], fields=list(kind))
            first = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(first, hits)],
                ["doc_id", "n_words", "hits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, hits array<struct<shingle: long, at: int, around: array<long>>>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items, contaminated.

    ``items`` lists the ids of the benchmark items with a window in the document,
    sorted as strings; ``n_hit`` counts the words inside any such window.
    Repeated items count once, an item with a null id marks words but is not
    listed, and null or empty texts have no words. Rows that share a doc_id are
    judged one by one. Without items nothing is contaminated.
    """
    prepare(docs.sparkSession)
    windows = cut_lineage(item_windows(items, window))
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    wanted = HashFilter(windows.select(F.explode("shingles").alias("shingle")), "shingle")
    keys = cut_lineage(find_rarest(windows, shingle_counts(docs, wanted, sizes)))
    scanned = cut_lineage(scan_documents(docs, HashFilter(keys, "shingle"), sizes, window)
                          .withColumn("row", F.monotonically_increasing_id()))
    length = F.size("words")
    found = (
        scanned.select("row", F.inline("hits")).join(keys, "shingle")
        .where(F.slice("around", window - F.col("offset"), length) == F.col("words"))
        .withColumn("start", F.col("at") - F.col("offset"))
        .select("row", "items", F.sequence("start", F.col("start") + length - 1).alias("places"))
        .groupBy("row").agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return scanned.drop("hits").join(found, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * ONE_WORD_IN >= F.col("n_words"))).alias("contaminated"))


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows; each is judged by its own text, whatever its doc_id."""
    rows = tell_rows_apart(docs)
    found = find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"), items).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, the list of items as a checksum."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
