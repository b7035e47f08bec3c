"""Remove repeated passages, wherever they begin and end, and keep the first of each.

A passage repeats if the same words in a row stand earlier, in another document or
in the same one. Such phrases are confirmed over all documents first. They then go
to the documents that hold them, and every batch of documents compiles its phrases
into one Aho-Corasick automaton, which finds each place of each phrase in one pass.
An automaton is thus never larger than its batch, however many phrases a corpus
repeats, and no document meets phrases that it can't hold.

To list every run of words would move more than the texts hold. A run is therefore
known by its anchor, the shorter run inside it with the smallest hash: neighbouring
runs mostly share one and form a single phrase. Only where an anchor stands between
different words, as at the ends of a passage, is each run a phrase of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.llm.line_dedup import smallest_of
from catalogsmith.llm.words import WHITE_SPACE, HashFilter, Words, chunks, prepare, word_bounds, words_of
from catalogsmith.operators.ordering import tell_rows_apart
from catalogsmith.session import cut_lineage, scratch_path

SIZE = 20

#: The automaton reads one character for each word; this many stay clear of UTF-16's surrogates.
_LETTERS = 55_000

#: Low bits of an anchor's rank that hold its place, so that the first of equal ones wins.
_PLACE = np.uint64((1 << 30) - 1)


@dataclass
class Runs:
    """Every run of ``size`` words within some texts: its text, first word over all texts, and anchor."""

    words: Words
    size: int
    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    new: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Runs:
        words = words_of(texts, WHITE_SPACE, lower=False)
        n = np.maximum(words.counts - size + 1, 0)
        text = np.repeat(np.arange(len(n)), n)
        start = words.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        short = max(size * 2 // 5, 1)
        at = np.arange(max(len(words.hashes) - short + 1, 0))
        hashes = words.hash_runs(at, at + short)
        place = (smallest_of(hashes & ~_PLACE | at.astype(np.uint64), size - short + 1)[start] & _PLACE).astype(np.int64)
        new = np.ones(len(text) + 1, bool)
        new[1:-1] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
        return cls(words, size, text, start, hashes[place], new)

    def phrases(self, whole: np.ndarray | None, single: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """(hash, text, place in the text, number of words) of phrases, and their first words over all texts.

        Runs in a row with one anchor are one phrase where ``whole`` is true, and each
        is one where ``single`` is. The hash is that of all its words.
        """
        first, last, wanted = [], [], np.flatnonzero(self.new)
        if whole is not None:
            chosen = whole[wanted[:-1]]
            first.append(wanted[:-1][chosen])
            last.append(wanted[1:][chosen] - 1)
        if single is not None:
            first.append(np.flatnonzero(single))
            last.append(first[-1])
        first, last = np.concatenate(first), np.concatenate(last)
        begin, end = self.start[first], self.start[last] + self.size
        text = self.text[first]
        return self.words.hash_runs(begin, end), text, begin - self.words.first[text], end - begin, begin, first


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder: half the size of a checkpoint where a table is narrow and long."""
    path = scratch_path(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_phrases(docs: DataFrame, size: int) -> DataFrame:
    """(row, phrases): what each of ``docs`` (row, text) repeats from an earlier place.

    A phrase is (hash, letters, row, place): a character for each word, and where it stands first.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            runs = Runs.of(part.column("text"), size)
            hashes, n = np.unique(runs.anchor[runs.new[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(hashes), pa.array(n)], ["anchor", "n"])

    shared = cut_lineage(docs.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    is_shared = HashFilter(shared, "anchor")

    def located(whole: HashFilter | None, single: HashFilter | None):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in chunks(batches, "text"):
                runs = Runs.of(part.column("text"), size)
                hashes, text, place, words, _, first = runs.phrases(whole and whole(runs.anchor), single and single(runs.anchor))
                yield pa.RecordBatch.from_arrays([_signed(hashes), _signed(runs.anchor[first]), part.column("row").take(pa.array(text)),
                                                  pa.array(place.astype(np.int32)), pa.array((place + words).astype(np.int32))],
                                                 ["hash", "anchor", "row", "place", "end"])

        return docs.mapInArrow(read, "hash long, anchor long, row long, place int, end int")

    first, n = F.min(F.struct("row", "place")).alias("first"), F.count(F.lit(1)).alias("n")
    phrases = stored(located(is_shared, None))
    around = cut_lineage(phrases.groupBy("anchor").agg(F.min("hash").alias("hash"), F.max("hash").alias("other"), first, n).where("n > 1"))
    runs = stored(located(None, HashFilter(around.where("hash != other"), "anchor")))
    # What slips in with an anchor that stands between the same words is no phrase of its own.
    alike = around.where("hash = other").select("anchor", "hash", "first")
    single = runs.groupBy("anchor", "hash").agg(first, n).where("n > 1").select("anchor", "hash", "first").join(alike, "anchor", "left_anti")
    places = ["hash", "row", "place", "end", "first"]
    later = F.col("first") != F.struct("row", "place")
    whole = phrases.join(alike, ["anchor", "hash"]).where(later).select(places)
    # Runs that follow each other cover the same words as the outer ones and every one that begins a run's length further.
    near = lambda step: F.coalesce(F.lag("place", step).over(Window.partitionBy("row").orderBy("place")) == F.col("place") - step, F.lit(False))
    ends = runs.join(single, ["anchor", "hash"]).where(later).withColumn("inside", near(1) & near(-1)).where(
        ~F.col("inside") | (F.col("place") % size == 0)).select(places)
    # Of three phrases in a row, the outer ones often cover the middle one.
    order = Window.partitionBy("row").orderBy("place", "end")
    covered = (F.lag("end").over(order) >= F.lead("place").over(order)) & (F.lead("end").over(order) >= F.col("end"))
    needed = whole.union(ends).withColumn("covered", (F.row_number().over(order) % 2 == 0) & F.coalesce(covered, F.lit(False))).where("NOT covered")
    found = stored(needed.select("hash", "row", F.col("first.row").alias("first_row"), F.col("first.place").alias("first_place")).distinct())

    # The words of a phrase come from its first place.
    key = F.col("hash").bitwiseXOR(F.col("first_row") * 1_000_003 + F.col("first_place"))
    is_first = HashFilter(cut_lineage(found.select(key.alias("key")).distinct()), "key")

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            runs = Runs.of(part.column("text"), size)
            every = is_shared(runs.anchor)
            hashes, text, place, words, begin, _ = runs.phrases(every, every)
            row = part.column("row").to_numpy()[text]
            at = np.flatnonzero(is_first(hashes ^ (row * 1_000_003 + place).astype(np.uint64)))
            letters, spans = spell(runs.words).tobytes(), zip(begin[at].tolist(), words[at].tolist())
            yield pa.RecordBatch.from_arrays([_signed(hashes[at]), pa.array([letters[2 * a: 2 * (a + n)] for a, n in spans], pa.binary())], ["hash", "letters"])

    letters = docs.mapInArrow(spelled, "hash long, letters binary").dropDuplicates(["hash"])
    return found.join(letters, "hash").groupBy("row").agg(
        F.collect_list(F.struct("hash", "letters", F.col("first_row").alias("row"), F.col("first_place").alias("place"))).alias("phrases"))


def spell(words: Words) -> np.ndarray:
    """A UTF-16 character for each word."""
    return (words.hashes % np.uint64(_LETTERS) + np.uint64(1)).astype("<u2")


def compiled(phrases: Iterator[dict]) -> ahocorasick.Automaton:
    """An automaton whose values are (hash, row, place, number of words) of the phrases with the same letters."""
    automaton = ahocorasick.Automaton()
    for p in phrases:
        letters = p["letters"].decode("utf-16-le")
        found = (p["hash"], p["row"], p["place"], len(letters))
        automaton.add_word(letters, {*automaton.get(letters, ()), found})
    automaton.make_automaton()
    return automaton


def without_repeats(part: pa.RecordBatch) -> Iterator[tuple[str | None, int, int]]:
    """(text without repeated words, number of words, words removed) for each row, phrases and text of ``part``.

    The text is None where nothing is removed.
    """
    phrases, texts = part.column("phrases"), part.column("text")
    automaton = compiled(p for own in phrases.to_pylist() for p in own or ())
    words = words_of(texts, WHITE_SPACE, lower=False)
    raw, at, starts, _ = word_bounds(texts, WHITE_SPACE)
    letters, found = spell(words), []
    for i in np.flatnonzero(phrases.is_valid().to_numpy(zero_copy_only=False)).tolist():
        a, b, row = int(words.first[i]), int(words.first[i + 1]), part.column("row")[i].as_py()
        for last, same in automaton.iter(letters[a:b].tobytes().decode("utf-16-le")):
            found += [(a + last + 1 - n, a + last + 1, key) for key, first, place, n in same if (row, last + 1 - n) != (first, place)]
    begin, end, hashes = np.array(found, np.int64).reshape(-1, 3).T
    # Different words can have the same letter.
    true = words.hash_runs(begin, end).view(np.int64) == hashes
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, begin[true], 1)
    np.add.at(edges, end[true], -1)
    gone = np.cumsum(edges[:-1]) > 0
    for i, n in enumerate(words.counts.tolist()):
        own = slice(int(words.first[i]), int(words.first[i + 1]))
        if not gone[own].any():
            yield None, n, 0
            continue
        # A word goes with the white space up to the next.
        bounds = np.concatenate((starts[own], at[i + 1: i + 2]))
        kept = raw[at[i]: at[i + 1]][np.repeat(np.concatenate(([True], ~gone[own])), np.diff(bounds, prepend=at[i]))]
        yield kept.tobytes().decode(), n, int(gone[own].sum())


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and new columns ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``size`` words that also begins earlier: in a
    document with a smaller doc_id, or further up in the same one. Runs are compared as
    they stand in the input, word for word with case and marks; white space doesn't
    matter. The rest of the text stays as it is.

    A null text stays null and has no words, as have empty and blank ones. Rows that share
    a doc_id are documents of their own, in order of a hash of their text, and rows
    without one come last. Words are compared by hashes.
    """
    clash = {"_row", "_phrases", "_cut", "n_words", "n_removed"} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten; rename them first")
    prepare(docs.sparkSession)
    rows = tell_rows_apart(docs)

    @F.arrow_udf("struct<text: string, words: long, removed: long>")
    def cut(row: pa.Array, text: pa.Array, phrases: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([row, text, phrases], ["row", "text", "phrases"])
        out = [x for part in chunks(iter([batch]), "text") for x in without_repeats(part)]
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))],
                                          ["text", "words", "removed"])

    found = stored(repeated_phrases(rows.select(F.col("_row").alias("row"), "text"), size).withColumnsRenamed({"row": "_row", "phrases": "_phrases"}))
    may_repeat = HashFilter(found, "_row")

    @F.arrow_udf("boolean")
    def repeats(row: pa.Array) -> pa.Array:
        return pa.array(may_repeat(row.to_numpy(zero_copy_only=False)))

    @F.arrow_udf("long")
    def count_words(text: pa.Array) -> pa.Array:
        counts = []
        for part in chunks(iter([pa.RecordBatch.from_arrays([text], ["text"])]), "text"):
            _, at, starts, _ = word_bounds(part.column("text"), WHITE_SPACE)
            counts.append(np.diff(np.searchsorted(starts, at)))
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    # Only documents that repeat something are shuffled and searched.
    columns = [*docs.columns, "n_words", "n_removed"]
    own = rows.where(~repeats("_row")).withColumns({"n_words": count_words("text"), "n_removed": F.lit(0).cast("long")})
    others = rows.where(repeats("_row")).join(found, "_row", "left").withColumn("_cut", cut("_row", "text", "_phrases")).withColumns({
        "text": F.coalesce("_cut.text", "text"), "n_words": F.col("_cut.words"), "n_removed": F.col("_cut.removed")})
    return own.select(columns).unionByName(others.select(columns))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier, as a digest."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
