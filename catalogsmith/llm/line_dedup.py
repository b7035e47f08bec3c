"""Delete passages that a document shares with an earlier one.

A passage counts from ``min_words`` words on, wherever it begins and ends. To
compare every run of that many words would move more data than the texts hold.
Each run is therefore known by an anchor, the smallest hash of the shorter runs
inside it: equal runs have equal anchors, and neighbouring runs mostly share
one. Where an anchor stands between the same words everywhere, its first
document holds all of its runs and later ones lose them. Only at the ends of
copied passages and around edits do the words differ; there the runs are
compared one by one. Documents are never compared in pairs, however many of
them hold the same passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import WHITE_SPACE, HashFilter, Words, chunks, prepare, words_of
from catalogsmith.session import cut_lineage

MIN_WORDS = 50

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    if len(values) < size:
        return values[:0]
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width:])


def runs(texts: pa.Array, min_words: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """(words of all texts; text, first word and anchor of every run of ``min_words`` words inside a text)."""
    words = words_of(texts, WHITE_SPACE, lower=False)
    n = np.maximum(words.counts - min_words + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    start = words.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    short = max(min_words * 2 // 5, 1)
    at = np.arange(max(len(words.hashes) - short + 1, 0))
    return words, text, start, smallest_of(words.hash_runs(at, at + short), min_words - short + 1)[start]


def document_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, anchors, around): the anchors of every text, each with a hash of all words in its runs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words, text, start, anchors = runs(part.column("text"), min_words)
            new = np.ones(len(text) + 1, bool)
            new[1:-1] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
            edges = np.flatnonzero(new)
            first, last = edges[:-1], edges[1:] - 1
            around = words.hash_runs(start[first], start[last] + min_words)
            bounds = np.searchsorted(text[first], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.ListArray.from_arrays(bounds, x.view(np.int64)) for x in (anchors[first], around))],
                ["id", "anchors", "around"])

    return docs.mapInArrow(read, "id long, anchors array<long>, around array<long>")


def copied_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, copied): hashes that name every run a document shares with an earlier one.

    A hash is that of a run, or an anchor that stands for all of its runs.
    Earlier means a smaller doc_id. Documents that copy nothing have no row.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    anchors = cut_lineage(document_anchors(docs, min_words)).select("id", F.inline(F.arrays_zip("anchors", "around"))).withColumnRenamed(
        "anchors", "hash")
    shared = cut_lineage(anchors.groupBy("hash").agg(
        F.min("id").alias("source"), F.max("id").alias("last"), (F.min("around") == F.max("around")).alias("same")).where("source < last"))
    differ = HashFilter(shared.where("not same"), "hash")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words, text, start, anchors = runs(part.column("text"), min_words)
            chosen = differ(anchors)
            hashes = words.hash_runs(start[chosen], start[chosen] + min_words)
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text[chosen])), pa.array(hashes.view(np.int64))], ["id", "hash"])

    single = cut_lineage(docs.mapInArrow(read, "id long, hash long"))
    first = cut_lineage(single.groupBy("hash").agg(F.min("id").alias("source"), F.max("id").alias("last")).where("source < last"))
    found = [own.select("id", "hash").join(sources.select("hash", "source"), "hash").where("source < id")
             for own, sources in ((anchors, shared.where("same")), (single, first))]
    return found[0].union(found[1]).groupBy("id").agg(F.collect_set("hash").alias("copied"))


def without_runs(text: str, copied: np.ndarray, min_words: int) -> tuple[str, int, int]:
    """(text without the runs that ``copied`` names, lines that lost all their words, words lost)."""
    words, _, start, anchors = runs(pa.array([text]), min_words)
    hit = start[np.isin(anchors.view(np.int64), copied) | np.isin(words.hash_runs(start, start + min_words).view(np.int64), copied)]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + min_words, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept, lines, at = [], 0, 0
    for line in text.split("\n"):
        places = [m.start() for m in _WORD.finditer(line)]
        own = gone[at: at + len(places)]
        at += len(places)
        if len(own) and own.all():
            lines += 1
            continue
        if own.any():
            pieces = [line[a:b] for a, b, lost in zip(places, [*places[1:], len(line)], own) if not lost]
            line = line[: places[0]] + "".join(pieces)
            line = line.rstrip() if own[-1] else line
        kept.append(line)
    return "\n".join(kept), lines, int(gone.sum())


def remove_copied_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with copied passages cut out of ``text``, and new columns ``lines_removed`` and ``words_removed``.

    Every run of ``min_words`` words or more that an earlier document holds goes,
    also from the middle of a line. Lines count as removed when they lose all
    their words. The first document with a passage keeps it. White space and blank
    lines do not separate passages, and blank lines stay. A null text stays null.
    Rows that share a doc_id are versions of one document: none is earlier than
    the other, and each loses what it copies from an earlier document. Rows with
    a null doc_id are left as they are.
    """
    clash = {"_id", "_copied", "_cut", "lines_removed", "words_removed"} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten; rename them first")

    @F.arrow_udf("struct<text: string, lines: int, words: int>")
    def without(text: pa.Array, copied: pa.Array) -> pa.Array:
        out = [without_runs(t.as_py(), c.values.to_numpy(), min_words) if t.is_valid and c.is_valid else (None, 0, 0)
               for t, c in zip(text, copied)]
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.string(), pa.int32(), pa.int32()))],
                                          ["text", "lines", "words"])

    copied = copied_runs(docs, min_words).select(F.col("id").alias("_id"), F.col("copied").alias("_copied"))
    # Only texts that lose words go through Python.
    cut = without(F.when(F.col("_copied").isNotNull(), F.col("text")), "_copied")
    return docs.join(copied, F.col("doc_id") == F.col("_id"), "left").withColumn("_cut", cut).withColumns({
        "text": F.coalesce("_cut.text", "text"),
        "lines_removed": F.col("_cut.lines"),
        "words_removed": F.col("_cut.words"),
    }).drop("_id", "_copied", "_cut")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages it copies from earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_copied_lines(docs)
