"""Closest services against a comparison of all, and successors of retired ids."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

from catalogsmith.operators.counterparts import candidate_pairs, closest_in_other_groups, word_vectors
from catalogsmith.plans.matches import closest_services, successors


def compare_all(rows):
    """{(grp, id, other): {id of the other group: cosine}} of all pairs that share a weighted word."""
    counts = {(g, i): Counter(re.findall(r"\w+", (text or "").casefold())) for g, i, text in rows}
    spread = Counter(w for c in counts.values() for w in c)
    vectors = {k: {w: n * math.log(len(rows) / spread[w]) for w, n in c.items() if spread[w] < len(rows)} for k, c in counts.items()}
    length = {k: math.sqrt(sum(x * x for x in v.values())) for k, v in vectors.items()}
    out = {}
    for a, va in vectors.items():
        for b, vb in vectors.items():
            dot = sum(x * vb.get(w, 0) for w, x in va.items()) if a[0] != b[0] else 0
            if dot > 0:
                out.setdefault((*a, b[0]), {})[b[1]] = dot / length[a] / length[b]
    return out


def check(spark, rows):
    texts = spark.createDataFrame(rows, "grp string, id string, text string")
    want, got = compare_all(rows), closest_in_other_groups(texts).collect()
    assert {(r.grp, r.id, r.other) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        scores = want[r.grp, r.id, r.other]
        assert math.isclose(r.similarity, max(scores.values())) and math.isclose(r.similarity, scores[r.match_id])
    return texts


def test_closest_equals_comparing_all(spark):
    draw = random.Random(5)
    # Few frequent and many rare words, as in real text.
    text = lambda: " ".join(f"w{int(draw.paretovariate(0.5)) % 3000}" for _ in range(draw.randint(0, 9)))
    rows = [(g, f"{g}{i}", text()) for g in "abc" for i in range(120)]
    rows += [("a", f"copy{i}", "One two, w1") for i in range(40)] + [("b", "turned", "w1 TWO one"), ("b", "none", None), ("c", "empty", " .,")]
    _, vectors = word_vectors(check(spark, rows))
    # The bounds leave out most of the pairs that share a word.
    assert candidate_pairs(vectors).count() < sum(map(len, compare_all(rows).values())) / 2


def test_words_that_all_share_and_no_rows(spark):
    check(spark, [("a", "1", "same"), ("b", "2", "same"), ("c", "3", "same same")])
    check(spark, [])


def test_the_first_row_of_a_service_counts_and_accents_do(spark):
    rows = [("a", 2, "x", "Late", "wrong"), ("a", 1, "x", "Résumé", None), ("b", 1, "y", None, "RÉSUMÉ!"), ("b", 2, "z", "resume", "late"), ("b", 3, None, "Résumé", "")]
    got = closest_services(spark.createDataFrame(rows, "source string, pos int, id string, name string, summary string")).collect()
    assert sorted((r.source, r.id, r.other_source, r.match_id, round(r.similarity, 9)) for r in got) == [("a", "x", "b", "y", 1.0), ("b", "y", "a", "x", 1.0)]


def test_successors_are_the_linked_ids_still_listed(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    crawls = {  # source, crawl: start, rows of id and url
        ("s", 9): (day(1), [("old", "u1"), ("gone", "u9"), ("back", "u5"), (None, "u1")]), ("s", 2): (day(2), [("middle", "u1"), ("middle", "u2"), ("gone", None)]),
        ("s", 3): (day(3), [("new", "u2"), ("also", "u2"), ("back", "u5"), ("new", "u2")]), ("t", 4): (day(1), [("old", "u2")])}
    rows = [(s, c, start, *row) for (s, c), (start, found) in crawls.items() for row in found]
    got = successors(spark.createDataFrame(rows, "source string, crawl_id long, started_at timestamp, id string, url string")).collect()
    assert sorted(map(tuple, got)) == [("s", "gone", [], day(2)), ("s", "middle", ["also", "new"], day(2)), ("s", "old", ["also", "new"], day(1))]
