"""Find collocations: phrases whose words stand together far more often than apart.

Counting every phrase of a corpus moves more data than the corpus has. Toivonen's
method counts few: a sample of the documents proposes phrases, and a pass over all
documents counts those and their negative border, which are the phrases that were
not proposed although all their parts were. A phrase can't be frequent unless its
parts are, so nothing is missed while no phrase of the border turns out frequent.
Where one does, a further pass counts the phrases that it is part of, until the
set is closed. The sample only decides how much work the passes have, never a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.llm.words import HashFilter, Words, chunks, hash_words, mix, prepare, word_bounds
from catalogsmith.session import cut_lineage, task_count

#: Marks and line breaks that no phrase crosses, and what parts words besides them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = PIECE_ENDS + b" \t"

#: Share of the documents that proposes phrases, and how often it must hold one.
SAMPLE = 0.2
SAMPLED_TIMES = 2

#: Phrases that a task holds before it hands their counts on.
HELD = 1 << 22


class Phrases:
    """The phrases of several texts as hashes, which differ between languages.

    ``runs[size]`` has one for each word that ``size`` words begin with;
    ``whole[size]`` tells which of them stay within one piece of text.
    """

    def __init__(self, part: pa.RecordBatch, longest: int):
        self.raw, at, self.starts, self.ends = word_bounds(part.column("text"), WORD_ENDS)
        first = np.searchsorted(self.starts, at)
        self.text = np.repeat(np.arange(part.num_rows), np.diff(first))
        names = part.column("lang").dictionary_encode()
        own = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "big") for x in names.dictionary.to_pylist()], np.uint64)
        hashes = hash_words(self.raw, self.starts, self.ends, True) + own[names.indices.to_numpy()][self.text]
        words = Words(first, mix(hashes))
        is_end = np.zeros(256, np.int32)
        is_end[list(PIECE_ENDS)] = 1
        piece = np.cumsum(is_end[self.raw])[self.starts] + self.text
        n = len(self.starts)
        self.runs, self.whole = {}, {}
        for size in range(1, longest + 1):
            start = np.arange(max(n - size + 1, 0))
            self.runs[size] = words.hash_runs(start, start + size)
            self.whole[size] = piece[start] == piece[start + size - 1]


def count_phrases(docs: DataFrame, longest: int, known: list[HashFilter] | None) -> DataFrame:
    """(size, hash, n, task): how often phrases of up to ``longest`` words occur, and the first task that met them.

    Without ``known``, all phrases count. With it, only those whose two parts of one
    word less may be in a filter, and of these only the ones that the filters before
    the last don't let through, so that no phrase counts twice. Single words count once,
    with the first filter.
    """

    def may_count(found: Phrases, size: int, filters: list[HashFilter]) -> np.ndarray:
        """Which phrases have both parts in one of the filters."""
        part = np.zeros(len(found.runs[size - 1]), bool)
        for one in filters:
            part |= one(found.runs[size - 1])
        return part[:-1] & part[1:]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {size: [] for size in range(1, longest + 1)}
        task = TaskContext.get().partitionId()

        def counted() -> Iterator[pa.RecordBatch]:
            for size, parts in held.items():
                hashes, n = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.empty(0, np.uint64), np.empty(0, np.int64))
                parts.clear()
                for a in range(0, len(hashes), 1 << 16):
                    own = hashes[a: a + (1 << 16)].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), size, np.int32)), pa.array(own), pa.array(n[a: a + len(own)]),
                                                      pa.array(np.full(len(own), task, np.int32))], ["size", "hash", "n", "task"])

        for part in chunks(batches, "text"):
            found = Phrases(part, longest)
            for size in held:
                chosen = found.whole[size]
                if known and size > 1:
                    chosen = chosen & may_count(found, size, known) & ~may_count(found, size, known[:-1])
                if size > 1 or not known or len(known) == 1:
                    held[size].append(found.runs[size][chosen])
            if sum(len(x) for parts in held.values() for x in parts) > HELD:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(read, "size int, hash long, n long, task int").groupBy("size", "hash").agg(F.sum("n").alias("n"), F.min("task").alias("task"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(size, hash, n, task) of every phrase of up to ``longest`` words that occurs ``least`` times or more."""
    proposed = cut_lineage(count_phrases(docs.sample(SAMPLE, seed=1), max(longest - 1, 1), None).where(F.col("n") >= min(SAMPLED_TIMES, least)))
    known = [HashFilter(proposed, "hash")]
    found = new = cut_lineage(count_phrases(docs, longest, known).where(F.col("n") >= least))
    # Frequent phrases of the border: their extensions have not been counted.
    while not (missed := new.join(proposed, ["size", "hash"], "left_anti").where(F.col("size") < longest)).isEmpty():
        missed = cut_lineage(missed)
        known.append(HashFilter(missed, "hash"))
        proposed = proposed.unionByName(missed)
        new = cut_lineage(count_phrases(docs, longest, known).where(F.col("n") >= least))
        found = found.unionByName(new)
    return found


#: Sets the hashes of one task apart from those of others.
_APART = 0x5DEECE66D


def phrase_cuts(docs: DataFrame, phrases: DataFrame, longest: int, by_task: bool) -> DataFrame:
    """(lang, hash, size, k, first, rest, n, phrase): every way to cut a phrase in two after its first ``k`` words.

    ``first`` and ``rest`` are the hashes of the parts. With ``by_task``, only the task that
    ``phrases`` names looks for a phrase. Cuts repeat, and those of a few other phrases slip in.
    The words stand in ``phrase``, with the first cut only.
    Rows of size 0 count the words of a language in ``n``.
    """
    key = F.col("hash").bitwiseXOR(F.col("task") * _APART if by_task else F.lit(0))
    wanted = HashFilter(phrases.select(key.alias("key")), "key")
    names = ["lang", "hash", "size", "k", "first", "rest", "n", "phrase"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        apart = np.uint64(TaskContext.get().partitionId() * _APART if by_task else 0)
        for part in chunks(batches, "text"):
            found = Phrases(part, longest)
            lang, text = part.column("lang"), found.text
            zero = pa.array(np.zeros(part.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([lang, zero, zero.cast(pa.int32()), zero.cast(pa.int32()), zero, zero,
                                              pa.array(np.bincount(text, minlength=part.num_rows)), pa.nulls(part.num_rows, pa.string())], names)
            written = found.raw.tobytes()
            for size in range(2, longest + 1):
                hashes = found.runs[size]
                at = np.flatnonzero(found.whole[size] & wanted(hashes ^ apart))
                own, first = np.unique(hashes[at], return_index=True)
                new = ~np.isin(own, seen, assume_unique=True)
                at = at[first[new]]
                seen = np.concatenate((seen, own[new])) if len(seen) < HELD else own[new]
                places = zip(found.starts[at].tolist(), found.ends[at + size - 1].tolist())
                phrase = pa.array([b" ".join(written[a:b].lower().split()).decode() for a, b in places], pa.string())
                for k in range(1, size):
                    yield pa.RecordBatch.from_arrays(
                        [lang.take(pa.array(text[at])), pa.array(hashes[at].view(np.int64)), pa.array(np.full(len(at), size, np.int32)),
                         pa.array(np.full(len(at), k, np.int32)), pa.array(found.runs[k][at].view(np.int64)),
                         pa.array(found.runs[size - k][at + k].view(np.int64)), pa.array(np.zeros(len(at), np.int64)),
                         phrase if k == 1 else pa.nulls(len(at), pa.string())], names)

    return docs.mapInArrow(read, "lang string, hash long, size int, k int, first long, rest long, n long, phrase string")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase is 2 to ``longest`` words of one piece of text that occur ``a`` >= ``least``
    times in a row; n counts all words of the language. Cut in two, its parts occur ``l``
    and ``r`` times, and its score is floor(1000000 * a * a / (l * r)) for the cut where
    that is lowest, the first such cut if several are. A phrase is left out if a
    longer one holds it in ``inside`` % of its places or more. Ties in score go to the
    larger ``a``, then to the phrase that comes first by its bytes.

    Letters A-Z are folded. A null lang is the language "und"; null and empty texts have
    no words, and every row counts, also repeated ones. Phrases are told apart by 64-bit hashes.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    frequent = frequent_phrases(docs, longest, least)
    phrases = frequent.where("size > 1")
    every = lambda cuts: cut_lineage(cuts.groupBy("lang", "hash", "size", "k", "first", "rest").agg(F.sum("n").alias("n"), F.min("phrase").alias("phrase")))
    cuts = every(phrase_cuts(docs, phrases, longest, by_task=True))
    words = cuts.where("size = 0").select("lang", "n")
    # Tasks can read other documents than before, as when the cluster has lost executors.
    if not (moved := cut_lineage(phrases.join(cuts, "hash", "left_anti"))).isEmpty():
        cuts = cuts.union(every(phrase_cuts(docs, moved, longest, by_task=False)))
    count = lambda key, name: frequent.select(F.col("hash").alias(key), F.col("n").alias(name))
    counted = cuts.where("size > 1").drop("n").join(count("hash", "a"), "hash").join(count("first", "l"), "first").join(count("rest", "r"), "rest")
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    counted = cut_lineage(counted.withColumns({"over": wide("a") * wide("a") * F.lit(1_000_000), "under": wide("l") * wide("r")}).withColumn(
        "score", F.expr("over div under")).drop("over", "under"))
    scored = counted.groupBy("lang", "hash", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min("phrase").alias("phrase")).select(
        "lang", "phrase", "hash", "a", "cut.*")
    # A phrase inside one that is two words longer is also inside one that is one word longer, with no fewer places.
    around = counted.where("size > 2 and k = 1").select(F.col("rest").alias("hash"), F.col("a").alias("longer")).union(
        counted.where("size > 2 and k = size - 1").select("first", "a")).groupBy("hash").agg(F.max("longer").alias("longer"))
    left = scored.join(around, "hash", "left").where(F.expr(f"longer is null or 100 * longer < {inside} * a"))

    # First within shares of a language, so that no task sorts a whole one.
    first = lambda df, *keys: df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    best = first(first(left, "lang", F.pmod("hash", F.lit(task_count(docs.sparkSession)))), "lang")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
