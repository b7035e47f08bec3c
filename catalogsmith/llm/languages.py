"""Tell which languages a text mixes, and in what proportions.

Every word has a likelihood in every language, from the frequencies of its
letter n-grams. Expectation-maximisation finds the proportions of languages
that explain a text's words best. Another language enters the set only if it
raises the likelihood by more than a penalty, so a few odd words don't make a
text bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import chunks, prepare, word_bounds

NOT_LETTERS = bytes(x for x in range(128) if not chr(x).isalpha())
UNDETERMINED = "und"
#: N-grams are three bytes and share this many slots.
SLOTS = 1 << 16
#: Texts per language that a model is fitted on, about.
TRAINING_TEXTS = 3000
#: Log-likelihood that each further language must add, times the logarithm of the word count.
PENALTY = 2.0
#: Proportions are settled when none moves by more than this.
SETTLED = 1e-3
#: Text predicted at once. Every word takes about 50 bytes per language meanwhile.
PREDICTED_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[list(NOT_LETTERS)] = 32


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(slot of the n-gram around every byte, text bounds, word starts, word ends)."""
    raw, at, starts, ends = word_bounds(texts, NOT_LETTERS)
    letters = _LOWER[raw]
    before, after = np.full_like(letters, 32), np.full_like(letters, 32)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    before[at[:-1][at[:-1] < len(raw)]] = 32
    after[at[1:][at[1:] > 0] - 1] = 32
    slots = ((before << 16 | letters << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)
    return slots, at, starts, ends


@dataclass
class Model:
    """Log-probability of every n-gram slot in every language."""

    languages: list[str]
    scores: np.ndarray

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(log-likelihood of every word in every language, number of the first word of each text)."""
        slots, at, starts, ends = ngrams(texts)
        out = np.empty((len(self.languages), len(starts)))
        for k, scores in enumerate(self.scores):
            total = np.concatenate(([0.0], np.cumsum(scores[slots], dtype=np.float64)))
            out[k] = total[ends] - total[starts]
        # A letter is in three n-grams, which would count all evidence three times.
        return out / 3, np.searchsorted(starts, at)


def fit(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn n-gram frequencies from the columns text and lang.

    Uses about ``texts`` different texts of each language, chosen by their hash,
    and each once however many rows hold it. Rows without text or lang are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in chunks(batches, "text"):
            for lang in part.column("lang").unique().to_pylist():
                own = part.filter(pa.compute.equal(part.column("lang"), lang))
                slots, _, starts, ends = ngrams(own.column("text"))
                inside = np.zeros(len(slots) + 1, np.int8)
                inside[starts] += 1
                inside[ends] -= 1
                total[lang] = total.get(lang, 0) + np.bincount(slots[np.cumsum(inside[:-1]) > 0], minlength=SLOTS)
        for lang, n in total.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(n[used])],
                                             ["lang", "slot", "n"])

    prepare(docs.sparkSession)
    known = docs.select("text", "lang", F.xxhash64("text").alias("hash")).where("text is not null and lang is not null")
    step = F.greatest(F.floor(F.count(F.lit(1)) / texts), F.lit(1)).alias("step")
    steps = known.select("lang", "hash").distinct().groupBy("lang").agg(step)
    chosen = known.join(F.broadcast(steps), "lang").where(F.pmod("hash", "step") == 0).dropDuplicates(["lang", "hash"])
    rows = chosen.select("text", "lang").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    n = np.full((len(languages), SLOTS), 0.5)
    n[np.searchsorted(languages, rows["lang"]), rows["slot"].to_numpy(np.int64)] += rows["n"].to_numpy(np.int64)
    return Model(languages, np.log(n / n.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture(words: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(proportions, log-likelihood) of each text's allowed languages, by expectation-maximisation.

    ``words`` are log-likelihoods by language and word; every text has a word.
    """
    n, text = np.diff(first), np.repeat(np.arange(len(first) - 1), np.diff(first))
    top = words.max(axis=0)
    likely = np.exp(words - top) + 1e-300
    shares = allowed / allowed.sum(axis=0)
    while True:
        joint = shares[:, text] * likely
        total = joint.sum(axis=0) + 1e-300
        after = np.add.reduceat(joint / total, first[:-1], axis=1) / n
        if np.abs(after - shares).max() < SETTLED:
            return after, np.add.reduceat(np.log(total) + top, first[:-1])
        shares = after


def choose_languages(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions by language and text, 0 for languages outside the chosen set."""
    single = np.add.reduceat(words, first[:-1], axis=1)
    best, value = single.argmax(axis=0), single.max(axis=0)
    shares = np.zeros_like(single)
    shares[best, np.arange(len(best))] = 1
    n = np.diff(first)
    # The languages in order of the words they explain best, after the one that explains most alone.
    wins = np.add.reduceat((words == words.max(axis=0)).astype(float), first[:-1], axis=1)
    wins[best, np.arange(len(best))] = np.inf
    rank = (-wins).argsort(axis=0, kind="stable").argsort(axis=0, kind="stable")
    limit = np.add.reduceat(words.max(axis=0), first[:-1])
    penalty = PENALTY * np.log(n + 1)
    open_ = np.flatnonzero(limit - value > penalty)
    for size in range(2, len(words) + 1):
        if not len(open_):
            break
        inside = np.concatenate([np.arange(first[i], first[i + 1]) for i in open_])
        bounds = np.concatenate(([0], np.cumsum(n[open_])))
        found, likelihood = mixture(words[:, inside], bounds, (rank[:, open_] < size).astype(float))
        better = likelihood - value[open_] > penalty[open_]
        open_, found = open_[better], found[:, better]
        shares[:, open_], value[open_] = found, likelihood[better]
    return shares


def identify(text: str | Column, model: Model) -> Column:
    """Struct column (lang, score, languages) for a text column.

    ``languages`` lists the chosen set with its proportions, largest first; lang
    is the first and score its proportion. Texts that are null or have no letter
    are ``und`` with score 0 and an empty set.
    """
    kind = "struct<lang: string, score: double, languages: array<struct<lang: string, share: double>>>"

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for part in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", PREDICTED_BYTES):
            words, first = model.words(part.column("text"))
            rows = np.flatnonzero(np.diff(first))
            found = [None] * part.num_rows
            if len(rows) and model.languages:
                shares = choose_languages(words, np.append(first[rows], first[-1]))
                for i, own in zip(rows, shares.T):
                    found[i] = [(model.languages[k], float(own[k])) for k in np.argsort(-own, kind="stable") if own[k] > 0]
            for value, text in zip(found, part.column("text").to_pylist()):
                if value and (text.isascii() or any(map(str.isalpha, text))):
                    out.append({"lang": value[0][0], "score": min(value[0][1], 1.0),
                                "languages": [{"lang": a, "share": b} for a, b in value]})
                else:
                    out.append({"lang": UNDETERMINED, "score": 0.0, "languages": []})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(
            pa.struct([("lang", pa.string()), ("share", pa.float64())])))]))

    return predict(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no language, by a model fitted on their own lang labels.

    Without any label, those are the texts that are null or have no letter.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify("text", model)["lang"] != UNDETERMINED)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of every document, by a model that never saw the quarter marked held_out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        F.transform("found.languages", lambda x: x["lang"]).alias("languages"))
