"""Hard negatives, collocations and repeated passages against brute-force versions."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from catalogsmith.llm import collocations, hard_negatives, repeats

VECTORS = "vec_id long, embedding array<float>, label int, cell string"


def nearest(rows, is_anchor, positives, negatives, low, high):
    """Hard negatives by comparing each anchor with every row."""
    first = {}
    for key, vector, label in rows:
        if None in (key, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (str(label), [math.floor(256 * x) for x in vector])
        first[key] = min(first.get(key, own), own)
    out = []
    for a in filter(is_anchor, first):
        label, vector = first[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), key, other) for key, (other, v) in first.items() if key != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            near = [x for x in scores if x[2] != label and -low * s <= -100 * x[0] <= -high * s][:negatives]
            out += [(a, p, i + 1, key, -s, -t) for i, (t, key, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("values", [1 << 22, 40])
def test_hard_negatives_match_all_comparisons(spark, monkeypatch, values):
    """Also when the rows need many blocks."""
    monkeypatch.setattr(hard_negatives, "CANDIDATE_VALUES", values)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", values)
    draw = random.Random(3)
    rows = [(i, [draw.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(4)], i % 3) for i in range(90)]
    rows += [(3, [9.0] * 4, 2), (3, [9.0] * 4, 2), (91, None, 1), (92, [1.0, None], 1), (93, [float("nan")] * 4, 1), (94, [float("inf")] * 4, 1),
             (None, [1.0] * 4, 1), (95, [1.0] * 4, None), (96, [], 1), (100, [0.0] * 4, 1), (110, [1.0, 1.0], 0), (120, [1e6] * 4, 0)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4, 20, 95).collect()
    assert sorted(map(tuple, got)) == nearest(rows, lambda a: a % 10 == 0, 3, 4, 20, 95)


def test_hard_negatives_of_no_rows(spark):
    vectors = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0


def test_the_search_stops_early_when_one_row_stands_out():
    """Rows in line with the anchor are found without reading the rest."""
    import numpy as np

    vectors = np.zeros((100_000, 2), np.int64)
    vectors[:, 0] = np.arange(100_000)
    lists = hard_negatives.SortedLists(np.arange(100_000), vectors)
    allowed = ReadRows(np.ones(100_000, bool))
    assert [x[0] for x in lists.best(np.array([1, 0]), [(None, None)], 3, allowed)[0]] == [99_999, 99_998, 99_997]
    assert allowed.read < 1000


class ReadRows:
    """An array that counts the rows read from it."""

    def __init__(self, rows):
        self.rows, self.read = rows, 0

    def __getitem__(self, at):
        self.read += len(at)
        return self.rows[at]


def best_phrases(rows, longest, least, inside, top):
    """Collocations from counts of every phrase."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= inside * found[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in within:
                score, k = min((10 ** 6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest,least,top", [(3, 10, 2000), (4, 3, 40), (2, 1, 10)])
def test_collocations_match_counts_of_every_phrase(spark, data_dir, longest, least, top):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).withColumn("hash", F.lit(1))
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    got = collocations.collocations(docs, longest, least, 50, top).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, longest, least, 50, top)


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_collocations_do_not_depend_on_the_sample(spark, monkeypatch, share):
    monkeypatch.setattr(collocations, "SAMPLE", share)
    rows = [("en", "New York is New York, new york city\tis big. city " * 4), (None, "a b c " * 30), ("und", "A b C"), ("de", None), ("de", ""),
            ("fr", "mot " * 50_000), ("en", "is is is")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, 3, 4, 50, 5).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, 3, 4, 50, 5)
    moving = docs.repartition(4, F.rand())  # each pass finds other documents in a task
    assert sorted(map(tuple, collocations.collocations(moving, 3, 4, 50, 5).collect())) == sorted(map(tuple, got))
    assert collocations.collocations(docs.limit(0)).count() == 0


def left_over(rows, size):
    """(id, words left, words removed) by looking up every run of words in all runs before it."""
    seen, out = set(), []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in seen:
                gone[i:i + size] = [True] * size
            seen.add(tuple(words[i:i + size]))
        out.append((key, [w for w, g in zip(words, gone) if not g], sum(gone)))
    return out


@pytest.mark.parametrize("size", [1, 4, 20])
def test_repeats_match_a_look_up_of_every_run(spark, size):
    draw = random.Random(size)
    word = lambda: draw.choice("ab") * draw.randint(1, 3)
    passage = [word() for _ in range(60)]
    rows = [(i, " ".join([word() for _ in range(draw.randint(0, 40))] + passage[draw.randint(0, 30):draw.randint(30, 60)] + [word()])) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "so " * 20_000), (64, "x" * 100_000 + " so" * 30), (65, " ".join(passage).upper()),
             (66, "\n" + "\n".join(passage) + "\n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, size).collect()}
    assert len(got) == len(rows)
    for key, words, removed in left_over(rows, size):
        assert (got[key]["n_removed"], got[key]["n_words"]) == (removed, removed + len(words))
        assert re.findall(r"[^\x20\x09-\x0D]+", got[key]["text"] or "") == words
    assert got[60]["text"] is None and got[62]["text"] == " \n\t " and got[60]["row"] == "x"


def test_repeats_of_shared_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (None, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 9, r["n_removed"], r["n_words"]) for r in repeats.remove_repeats(docs).collect())
    assert got == [(1, 0, 30), (1, 30, 30), (9, 0, 0), (9, 30, 31)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="n_words"):
        repeats.remove_repeats(docs.withColumn("n_words", F.lit(1)))
