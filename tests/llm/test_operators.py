"""Corpus operators against brute-force versions on small texts and on the sample tables.

Every odd table holds a null text, an empty and a blank one, repeated rows, a
null id, and a column whose name an operator might use itself.
"""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catalogsmith.llm import (decontamination, languages, licenses, line_dedup, main_text, packing, quality, sharding,
                              similarity, surrogates, words)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def documents(spark, texts, lang="en"):
    rows = [(i, t, lang, "s", len(t or ""), "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, "one two three four five"), (2, None), (3, ""), (4, " \n\t "), (5, "One TWO three four five"), (5, "One TWO three four five"),
       (None, "one two three four six"), (7, "ein Wort"), (8, "x" * 100_000 + " " + "word " * 30_000)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return root, spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()


def jaccard_groups(rows, size, percent):
    """(id, shingles, smallest id reachable), comparing all documents that share a shingle."""
    sets = []
    for key, text in rows:
        found = SPACED.findall(fold(text))
        sets.append((key, {tuple(found[i:i + size]) for i in range(max(len(found) - size, 0) + 1)} if found else set()))
    group, holders = list(range(len(sets))), collections.defaultdict(list)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, own) in enumerate(sets):
        shared = collections.Counter(j for x in own for j in holders[x])
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j][1]) - n):
                group[top(i)] = top(j)
        for x in own:
            holders[x].append(i)
    smallest = {}
    for i, (key, _) in enumerate(sets):
        if key is not None:
            smallest[top(i)] = min(smallest.get(top(i), key), key)
    return [(key, len(own), smallest.get(top(i))) for i, (key, own) in enumerate(sets)]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_match_all_comparisons(spark, tables, odd, size, percent):
    root, rows = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    got = sorted(map(tuple, similarity.similar_groups(docs, size, percent).collect()), key=repr)
    assert got == sorted(jaccard_groups(rows, size, percent), key=repr)
    got = sorted(map(tuple, similarity.similar_groups(odd, size, percent).collect()), key=repr)
    assert got == sorted(jaccard_groups(ODD, size, percent), key=repr)


def test_search_finds_every_link_of_random_sets():
    random = np.random.default_rng(5)
    base = random.choice(10_000, 60, replace=False).astype(np.uint64)
    sets = []
    for _ in range(80):
        own = base.copy()
        n = random.integers(0, 9)
        own[random.choice(60, n, replace=False)] = random.integers(10_000, 1 << 40, n)
        sets.append(np.unique(own[: random.integers(50, 61)]))
    links = similarity.search(sets, 85)
    component = {i: {i} for i in range(len(sets))}
    for i, j in links:
        a, b = set(sets[i].tolist()), set(sets[j].tolist())
        assert 100 * len(a & b) >= 85 * len(a | b)
        joined = component[i] | component[j]
        component.update(dict.fromkeys(joined, joined))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            assert 100 * both < 85 * (len(a) + len(b) - both) or j in component[i]


def test_keep_one_of_similar(spark):
    text = " ".join(f"w{i}" for i in range(60))
    kept = similarity.keep_one_of_similar(documents(spark, [(3, text), (1, text + " end"), (2, "other words here"), (4, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_rows_are_dropped_by_their_own_text(spark):
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    docs = documents(spark, [(5, text), (5, text), (5, other), (None, text), (None, "only here"), (None, "only here"), (7, None), (7, None)])
    kept = similarity.keep_one_of_similar(docs).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(
        [(5, text), (5, other), (None, "only here"), (7, None), (7, None)], key=repr)
    clean = decontamination.keep_clean(docs, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in clean), key=repr) == sorted(
        [(5, other), (None, "only here"), (None, "only here"), (7, None), (7, None)], key=repr)
    docs = documents(spark, [(None, f"a {text}"), (5, f"b {text}"), (5, f"c {text}"), (3, f"{text} d"), (None, None)])
    cut = corpus_pipeline.remove_copied_lines(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in cut), key=repr) == sorted([(None, "a"), (5, "b"), (5, "c"), (3, f"{text} d"), (None, None)], key=repr)


def contamination(rows, items):
    windows = collections.defaultdict(set)
    for item, text in items:
        found = ALPHANUMERIC.findall(fold(text))
        for i in range(max(len(found) - 13, 0) + 1 if found else 0):
            windows[tuple(found[i:i + 13])].add(item)
    out = []
    for key, text in rows:
        found, hit, ids = ALPHANUMERIC.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if own := windows.get(tuple(found[i:i + size])):
                    hit |= set(range(i, i + size))
                    ids |= {str(x) for x in own if x is not None}
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((key, len(found), len(hit), len(ids), digest, len(hit) > 0 and 20 * len(hit) >= len(found)))
    return out


def test_contamination_matches_window_search(spark, tables):
    root, rows = tables
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    got = decontamination.contaminated_documents(spark, root).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(contamination(rows, items), key=repr)


@pytest.mark.parametrize("items", [[], [(1, "two THREE"), (None, "word"), (3, None), (4, "")], [(1, "four five"), (1, "one")]])
def test_contamination_by_short_items(spark, odd, items):
    got = decontamination.find_contamination(odd, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = contamination(ODD, items)
    assert sorted(((r[0], r.n_words, r.n_hit, len(r[3]), r.contaminated) for r in got), key=repr) == sorted(
        ((a, b, c, d, f) for a, b, c, d, _, f in want), key=repr)


def test_packing_keeps_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(i, t) for i, (_, t) in enumerate(ODD[:8])] + [
        (20, "a  b \n\n c\n d   e\t\tf"), (21, "It's 12 o'clock,  naïve  \r\n x"), (22, " lead  trail "), (23, "日本 語 🙂 ok")]
    pieces = packing.pack_documents(documents(spark, texts), longest=16).orderBy("doc_id", "start").collect()
    for key, text in texts:
        own = [p for p in pieces if p.doc_id == key]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 16 and p.doc_tokens == len(ids) for p in own)
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]


def test_shards_are_even_and_recomputable(spark, tables, odd):
    rows = sharding.sharded_documents(spark, tables[0]).collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    texts = dict((r.doc_id, r.text) for r in tables[1])
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    place = sharding.shard_documents(odd.select("doc_id"), 4).collect()
    shard, slot = sharding.locate(np.array([r.row for r in place]), len(place), 4)
    assert [(r.shard, r.slot) for r in place] == list(zip(shard, slot))
    assert sharding.shard_documents(odd.select("doc_id").limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_exact(total):
    place = sharding.permute(np.arange(total), total)
    assert sorted(place) == list(range(total))
    assert total < 17 or (place != sharding.permute(np.arange(total), total, seed=1)).any()


BLOCK = "\n".join(" ".join(f"{a}{i}" for i in range(20)) for a in "abc")


def test_copied_blocks_go_from_later_documents(spark):
    moved = "\n".join(reversed(BLOCK.split("\n")))
    docs = documents(spark, [(1, f"own\n{BLOCK}"), (2, f"first\n{BLOCK}\n\nlast"), (3, BLOCK.split("\n")[0] + "\nshort"), (4, None),
                             (5, f"{BLOCK}\nx\n{BLOCK}"), (6, moved), (7, BLOCK), (7, BLOCK), (None, BLOCK), (8, "")])
    got = collections.defaultdict(list)
    for r in line_dedup.remove_copied_lines(docs).collect():
        got[r.doc_id].append((r.text, r.lines_removed))
    assert got[1] == [(f"own\n{BLOCK}", 0)]
    assert got[2] == [("first\n\nlast", 3)]
    assert got[3] == [(BLOCK.split("\n")[0] + "\nshort", 0)]
    assert got[5] == [("x", 6)] and got[6] == [(moved, 0)]
    assert got[7] == [("", 3)] * 2 and got[None] == [(BLOCK, 0)]
    assert got[4] == [(None, 0)] and got[8] == [("", 0)]


def test_every_removed_line_is_kept_somewhere_earlier(spark, tables):
    before = {r.doc_id: (r.text or "").split("\n") for r in tables[1]}
    after = {r.doc_id: (r.text or "").split("\n") for r in line_dedup.deduplicated_lines(spark, tables[0]).collect()}
    # A passage may begin and end inside a line, which parts two pairs of neighbouring words; all other pairs are kept.
    pairs = lambda line: list(zip(line.split(), line.split()[1:])) or [line.strip()]
    first = {}
    for key in sorted(after):
        for line in after[key]:
            for pair in [line.strip(), *pairs(line)]:
                first.setdefault(pair, key)
    gone = [(key, x) for key in before for x in before[key] if collections.Counter(before[key])[x] > collections.Counter(after[key])[x]]
    assert gone and all(sum(first.get(pair, key + 1) > key for pair in pairs(line)) <= 2 * (1 + len(line.split()) // 50)
                        for key, line in gone if line.strip())


def test_every_common_run_goes(spark, tables):
    words = {}
    for key, text in tables[1]:
        words.setdefault(key, []).append(SPACED.findall(text or ""))
    w = [f"w{i}" for i in range(400)]
    edited = [x + "!" if i % 55 == 0 else x for i, x in enumerate(w)]
    made = [(1, w), (2, ["a"] * 9 + w[100:151] + ["b"]), (3, w[20:40] + ["c"]), (4, w[20:69]), (5, edited), (6, w[30:80] + w[90:139]), (7, edited[50:120])]
    for docs, own in ((documents(spark, [(i, " ".join(x[:70]) + "\n" + "  ".join(x[70:])) for i, x in made]), {i: [x] for i, x in made}),
                      (spark.read.parquet(f"{tables[0]}/documents.parquet"), words)):
        first = {}
        for key, versions in own.items():
            for x in versions if key is not None else ():
                for i in range(len(x) - 49):
                    run = tuple(x[i:i + 50])
                    first[run] = min(first.get(run, key), key)
        want = []
        for key, versions in own.items():
            for x in versions:
                gone = {i + k for i in range(len(x) - 49) if key is not None and first[tuple(x[i:i + 50])] < key for k in range(50)}
                want.append((key, len(gone), [y for i, y in enumerate(x) if i not in gone]))
        got = [(r.doc_id, r.words_removed, SPACED.findall(r.text or "")) for r in line_dedup.remove_copied_lines(docs).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr) and any(n for _, n, _ in got)


def quality_counts(text):
    found = SPACED.findall(text or "")
    places = collections.defaultdict(list)
    for i in range(len(found) - 2):
        places[tuple(found[i:i + 3])].append(i)
    repeated = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_held_out_labels(spark, tables, odd):
    got = quality.document_quality(spark, tables[0]).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(((k, *quality_counts(t)) for k, t in tables[1]), key=repr)
    labels = dict(tuple(r) for r in spark.read.parquet(f"{tables[0]}/labels.parquet").select("doc_id", "quality").collect())
    judged = [(r.kept, labels[r.doc_id]) for r in got if not r.base_failed and labels.get(r.doc_id) is not None]
    assert sum(kept == bool(good) for kept, good in judged) >= 0.95 * len(judged)
    got = quality.judge_quality(odd).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_repeat_words) for r in got), key=repr) == sorted(
        ((k, quality_counts(t)[0], quality_counts(t)[4]) for k, t in ODD), key=repr)
    assert quality.judge_quality(odd.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, tables):
    truth = dict(tuple(r) for r in spark.read.parquet(f"{tables[0]}/documents.parquet").select("doc_id", "lang").collect())
    got = languages.document_languages(spark, tables[0]).collect()
    texts = dict((r.doc_id, r.text) for r in tables[1])
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id] or ""))) for r in got)
    held = [r for r in got if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_language_mixtures(spark):
    english, german = "the of and that with this from have were their", "der und die nicht mit sich auch eine werden durch"
    model = languages.fit(spark.createDataFrame([(english * 99, "en"), (german * 99, "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame([(english * 3,), ((english + " ") * 4 + german + " " + german,), (None,), ("12 !",), ("é" * 3,)], "text string")
    got = [r.found for r in docs.select(languages.identify("text", model).alias("found")).collect()]
    assert [x.lang for x in got[2:4]] == ["und", "und"] and got[4].lang in model.languages
    assert [x.lang for x in got[0].languages] == ["en"] and [x.lang for x in got[1].languages] == ["en", "de"]
    assert abs(got[1].languages[1].share - 1 / 3) < 0.1


def test_copies_do_not_sway_the_language_model(spark):
    rows = [("the cat sat on the mat", "en"), ("a dog ran", "en"), ("der Hund und die Katze", "de"), ("ein Haus", "de")]
    fit = lambda rows: languages.fit(spark.createDataFrame(rows, "text string, lang string"), texts=2)
    once, often = fit(rows), fit(rows + rows[:1] * 50 + rows[2:] * 40)
    assert once.languages == often.languages == ["de", "en"] and (once.scores == often.scores).all()


def test_licence_scan(spark):
    # Notices written for this test.
    text = "x\nUnder the MIT  License.\nAlso: Apache-license!\n// SPDX-License-Identifier: MIT OR (Apache-2.0 AND BSD-3-Clause)\nbymit license"
    docs = documents(spark, [(1, text), (2, None), (3, "permit licensed cc bye"), (4, "CC BY-NC 4.0")])
    one, two, three, four = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert (one.n_base, one.first_word, one.last_word, one.base_labels) == (2, 3, 6, ["apache", "mit"])
    assert one.expressions == ["mit or (apache-2.0 and bsd-3-clause)"] and "bsd-3-clause" in one.labels and one.score == 1
    assert (two.n_words, two.n_base, two.first_word, two.labels, two.score) == (0, 0, None, [], 0)
    assert three.n_base == 0 and four.base_labels == ["cc-by"] and four.labels == ["cc-by", "cc-by-nc"]


@pytest.mark.parametrize("expression,ways", [
    ("MIT", ["mit"]), ("A or B and C", ["a", "b&c"]), ("(A or B) and C */", ["a&c", "b&c"]),
    ("GPL-2.0 WITH Classpath or MIT", ["gpl-2.0 with classpath", "mit"]), ("A and", None), ("(A", None), ("or A", None), ("", None)])
def test_licence_expressions(expression, ways):
    steps = licenses.postfix(expression)
    assert (licenses.evaluate(steps)[0] if steps else None) == ways


# Pages made up for this test.
ARTICLE = "<p>First &amp; long paragraph,\n with <b>te</b>xt. It goes on, and on.</p><p>Second one, shorter.</p>"
WANT = "First & long paragraph, with text. It goes on, and on.\n\nSecond one, shorter."


@pytest.mark.parametrize("html,text", [
    (f"<nav><a>Menu</a></nav><article><h1>Title</h1>{ARTICLE}<div class=comments><p>I agree, really, with all of it.</p></div></article>", f"Title\n\n{WANT}"),
    (f"<div class='top menu'><a>Home</a></div><div id=main>{ARTICLE}</div><aside>More, and more, and more of it.</aside><footer>(c)</footer>", WANT),
    (f"<script>var a = '<p>no</p>';</script><!-- <p>no</p> -->{ARTICLE}<form>Name, please: <input></form>", WANT),
    (f"<article><svg-icon name=x></svg-icon><button-group><p>Before, and before.</p></button-group>{ARTICLE}</article>", f"Before, and before.\n\n{WANT}"),
    (f"<main><div class=x1><a>Home</a> <a>News</a></div><article id=p1><h2>A</h2>{ARTICLE}</article><div class=x2>Buy now</div>"
     f"<article id=p2><h2>B</h2>{ARTICLE}</article><ul><li><a>Next page</a></li></ul></main>", f"A\n\n{WANT}\n\nB\n\n{WANT}"),
    ("<article><p>one<p>two<br>lines<script>x", "one\n\ntwo lines"), (None, ""), ("", ""), ("<div>" * 5000 + "deep, here.", "deep, here."), ("<", "<")])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_pages_keep_their_rows(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "odd", "pages.parquet"))
    got = main_text.page_texts(spark, os.path.join(data_dir, "odd")).collect()
    assert len(got) == pages.count() and all(r.n_chars == len(r.text) for r in got)
    assert not [r for r in got if "&copy;" in r.text or "©" in r.text or "<p>" in r.text]


def test_surrogates_are_consistent_and_distinct(spark):
    # Names, numbers and passwords made up for this test.
    texts = ["Mrs. Anna Smith, +1 (988) 555-2485 or 988-555-2485; Mr Smith", "Г-жа Анна Петрова a.b@Mail.example.com 4111 1111 1111 1111",
             "4111111111111111 a.b@mail.example.com password=b7db7aa4a5fcc78305 10.1.2.3", None, "", "version 3.0, no data", "version 3.0, no data"]
    rows = surrogates.replace_personal_data(documents(spark, list(enumerate(texts))), "key").orderBy("doc_id").collect()
    out = [r.text for r in rows]
    woman, phone, short, man = re.fullmatch(r"Mrs\. (\w+ \w+), \+1 (\(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4}); Mr (\w+)", out[0]).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", short) != "9885552485"
    assert woman.split()[0] in surrogates.FIRST_NAMES["woman", "Latin"] and woman.split()[1] == man != "Smith"
    assert re.fullmatch(r"Г-жа [а-яА-Я]+ [а-яА-Я]+ \w\.\w@\w+\.\w+\.com( \d{4}){4}", out[1])
    card, mail = out[2].split()[:2]
    assert card == out[1][-19:].replace(" ", "") and mail == out[1].split()[3]
    assert re.search(r" password=[0-9a-f]{18} (\d+\.){3}\d+$", out[2]) and "b7db7aa4" not in out[2]
    assert out[3:] == texts[3:] and [r.n_entities for r in rows] == [4, 3, 4, 0, 0, 0, 0]


def test_surrogates_never_meet(spark):
    # Short numbers collide often, so that entities have to draw again.
    entities = spark.range(10, 70).select(F.lit("social_number").alias("kind"), F.col("id").cast("string").alias("same"))
    made = surrogates.make_surrogates(entities.where("same < '40'"), "key").collect()
    assert len({r.made for r in made}) == len(made) == 30
    assert not {r.made for r in made} & {r.same for r in made}


def test_surnames_stay_the_same_in_all_names(spark):
    # Names made up for this test: more given names than there are to draw from, and surnames that meet.
    rows = [("man", f"{a}{b} smith") for a in "abcdefgh" for b in "xyzvw"] + [("man", "smith"), ("woman", "smith"), ("woman", "j smith")]
    rows += [("man", f"{kind}name{i}") for i in range(1500) for kind in ("", "anna ")]
    made = {(r.kind, r.same): r.made for r in surrogates.make_surrogates(spark.createDataFrame(rows, "kind string, same string"), "key").collect()}
    assert len(made) == len(rows)
    assert {x.split()[-1] for (_, same), x in made.items() if same.endswith("smith")} == {made["man", "smith"]}
    assert len({x for (kind, _), x in made.items() if kind == "man"}) == len(rows) - 2
    assert all(made["man", f"anna name{i}"].split()[-1] == made["man", f"name{i}"] for i in range(1500))


def test_all_parts_and_mentions_of_a_name_go(spark):
    # Names made up for this test.
    texts = ["Mrs Anna Maria Schmidt met Mr J. Smith. Smith's friend Anna left; Smithson and Schmidt stayed.", "Smith and Anna"]
    one, two = surrogates.replace_personal_data(documents(spark, list(enumerate(texts))), "key").orderBy("doc_id").collect()
    found = re.fullmatch(r"Mrs (\w+) (\w+) (\w+) met Mr (\w)\. (\w+)\. (\w+)'s friend (\w+) left; Smithson and (\w+) stayed\.", one.text).groups()
    assert found[4] == found[5] and found[0] == found[6] and found[2] == found[7] and one.n_entities == 5
    assert not {"Anna", "Schmidt", "Smith"} & set(re.findall(r"\w+", one.text)) and two.text == texts[1]


def test_word_hashes_follow_the_words():
    texts = ["The  cat\tsat", None, "", "the cat SAT", "é the", "a" * 600_000 + " cat"]
    found = words.words_of(pa.array(texts), words.WHITE_SPACE)
    assert found.counts.tolist() == [3, 0, 0, 3, 2, 2]
    assert found.hashes[:3].tolist() == found.hashes[3:6].tolist() and found.hashes[9] == found.hashes[1]


def test_pipeline_keeps_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and kept.count() >= 0.9 * docs.count(), name
    text = " ".join(f"word{i}" for i in range(60))
    odd = documents(spark, [(1, text), (2, text), (3, None), (4, "12"), (5, "other text")]).drop("component")
    for _, stage in corpus_pipeline.STAGES[:3]:
        odd = stage(spark, odd, root)
    assert sorted(r.doc_id for r in odd.collect()) == [1, 5]
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), root)
        assert empty.count() == 0


LONG = "This paragraph has words, marks, and some length to it; it goes on for a while. " * 3


@pytest.mark.parametrize("block,text", [
    ("<p><a href=x>A paragraph that is one link.</a></p>", "A paragraph that is one link."), ("<ul><li><a href=x>linked</a></li></ul>", "linked"),
    ("<div>Note well.</div>", "Note well."), ("<p class='share-price'>Price 5</p>", "Price 5"),
    ("<section id='search-methods'><p>How we searched.</p></section>", "How we searched."), ("<p>Let <math><mi>x</mi></math> be.</p>", "Let x be."),
    ("<div class='share-buttons'>Share</div>", None), ("<aside>Aside.</aside>", None)])
def test_an_article_stays_whole(block, text):
    page = f"<body><nav><a>Home</a></nav><article><p>{LONG}</p>{block}<p>{LONG}</p></article></body>"
    assert main_text.main_text(page).split("\n\n") == [LONG.strip(), *([text] if text else []), LONG.strip()]


def test_long_licence_expressions_and_many_notices():
    """Both take time in proportion to their length."""
    pairs = " and ".join(["(mit or isc)"] * 100)
    assert licenses.scan_text(f"SPDX-License-Identifier: {pairs}")[6][0].count("mit or isc") == 100
    found = licenses.scan_text("x mit license " * 300_000)
    assert found[:4] == (900_000, 300_000, 1, 899_998)


def test_masks_and_common_words_are_no_personal_data(spark):
    """Secrets and people are made up for the test."""
    texts = ["password: ********", "Mr Will May called. In May it will rain. Will it? May it.", "Mrs Anna Smith Monday came. On Monday Smith left.",
             "Mr SMITH and Mr Smith", *(f"secret: *******{i}" for i in range(10)), *(f"secret: *******{c}" for c in "abcdef")]
    got = [r.text for r in surrogates.replace_personal_data(documents(spark, list(enumerate(texts))), "key").orderBy("doc_id").collect()]
    assert got[0] == texts[0]
    assert got[1].endswith("In May it will rain. Will it? May it.") and "Will May" not in got[1]
    assert " Monday came. On Monday " in got[2] and "Smith" not in got[2]
    loud, quiet = re.fullmatch(r"Mr (\w+) and Mr (\w+)", got[3]).groups()
    assert loud == quiet.upper() and loud != "SMITH"
    assert len(set(got[4:])) == 16 and not set(got[4:]) & set(texts)


def test_languages_without_any_label(spark):
    docs = documents(spark, [(1, "some words"), (2, None), (3, "123 !"), (4, "слово")], None).withColumn("_language", F.lit("kept"))
    for labelled in (docs, docs.withColumn("lang", F.lit("en"))):
        kept = languages.keep_identified(labelled)
        assert sorted(r.doc_id for r in kept.collect()) == [1, 4] and kept.columns == docs.columns
