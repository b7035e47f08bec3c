"""Key, name, summary and URL rules: hand-picked values, and laws on random strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogsmith.functions import text as X


def run(spark, rule, values, *extra):
    """Apply ``rule(col('v'), *extra)`` to each value; results in input order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", rule(F.col("v"), *extra).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


ALPHABET = st.sampled_from(list("abcXYZ .,&()*/-?\t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u3000éÉßΣς"))
TEXTS = st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_laws_of_keys(spark, values):
    """Keys hold no separator, and the key of a name's key is the key itself."""
    for rule, forbidden in ((X.key_from_name, " ,&"), (X.key_from_headline, " .()*")):
        keys = run(spark, rule, values)
        assert not [k for k in keys if set(k) & set(forbidden)]
    names = run(spark, X.key_from_name, values)
    assert run(spark, X.key_from_name, names) == names
    labels = run(spark, X.key_from_label, values, F.lit("suite"))
    assert not [k for k in labels if set(k) & set(" ,&/")]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_laws_of_collapsed_white_space(spark, values):
    tidy = run(spark, X.collapse_whitespace, values)
    assert not [t for t in tidy if t != " ".join(t.split())]
    assert ["".join(t.split()) for t in tidy] == ["".join(v.split()) for v in values]


def test_key_from_label_values(spark):
    values = ["connect: suite Mail & Calendar", " /products/Docs, Sheets ", "Suite chat", "connect: a/b"]
    assert run(spark, X.key_from_label, values, F.lit("suite")) == [
        "mail-and-calendar", "docs-sheets", "suite-chat", "ab"]


def test_key_from_href_values(spark):
    values = ["/products/ember-auth", "/products/storage", "https://x.test/a"]
    assert run(spark, X.key_from_href, values, F.lit("ember")) == ["auth", "storage", "https://x.test/a"]


def test_case_fold_covers_all_of_unicode(spark):
    assert run(spark, X.case_fold, ["STRASSE Straße", "µ", "ΐ", "և", "ΣΑΣ", None]) == [
        "strasse strasse", "μ", "\u03b9\u0308\u0301", "եւ", "σασ", None]


def test_key_from_name_values(spark):
    values = ["Cloud Run", "A, B & C", " lead", "ΟΔΟΣ ΣΟΦΟΣ", "İstanbul", "tab\tkept"]
    assert run(spark, X.key_from_name, values) == [
        "cloud-run", "a-b-and-c", "-lead", "οδος-σοφος", "i̇stanbul", "tab\tkept"]


def test_key_from_headline_values(spark):
    assert run(spark, X.key_from_headline, ["Cloud SQL (Beta)*  　", " Big.Query"]) == [
        "cloud-sql-beta", "-big-query"]


def test_key_from_url_values(spark):
    values = [
        "https://c.example.test/en-us/products/app-service/",
        "https://c.example.test/en-us/services/cache/redis/?tab=1",
        "https://c.example.test/en-us/pricing/calculator/",
        "nothing",
    ]
    assert run(spark, X.key_from_url, values) == ["app-service", "cache-redis", "calculator",
                                                  None]


def test_clean_names_by_profile(spark):
    assert run(spark, lambda c: X.clean_name(c, "sibling_cards"),
               ["Lab ᴾᴿᴱⱽᴵᴱᵂ", " PREVIEW x "]) == ["Lab Preview", " Preview x "]
    assert run(spark, lambda c: X.clean_name(c, "section_cards"), ["  Spanner* \n"]) == [
        "Spanner"]
    gap = " " * 25
    assert run(spark, lambda c: X.clean_name(c, "grid_cards"),
               [f" Cloud{gap}Functions\n", f"a{gap}{gap}b", f"a{gap} b"]) == [
        "Cloud-Functions", "a--b", "a- b"]


def test_clean_summaries_by_profile(spark):
    assert run(spark, lambda c: X.clean_summary(c, "sibling_cards"),
               [" Wait... ", "No dot", None]) == ["Wait..", "No dot", None]
    assert run(spark, lambda c: X.clean_summary(c, "section_cards"), [None, "\xa0x "]) == [
        "", "x"]


def test_absolutize_by_profile(spark):
    base = F.lit("https://s.example.test/")
    hrefs = ["https://a/x", "http://b/y", "./../z", "/w"]
    assert run(spark, lambda c: X.absolutize_url(c, base, "section_cards"), hrefs) == [
        "https://a/x", "https://s.example.test/http://b/y", "https://s.example.test/./../z",
        "https://s.example.test//w"]
    assert run(spark, lambda c: X.absolutize_url(c, base, "grouped_lists"), hrefs) == [
        "https://a/x", "https://s.example.test/http://b/y", "https://s.example.test/z",
        "https://s.example.test/w"]
    assert run(spark, lambda c: X.absolutize_url(c, base, "grid_cards"),
               ["https:x", "https://q"]) == ["https://s.example.test/https:x", "https://q"]


def test_strip_tracking(spark):
    suffix = F.lit("/?did=ap_card&trk=ap_card")
    assert run(spark, X.strip_tracking, ["https://n/p/?did=ap_card&trk=ap_card",
                                         "https://n/p/?x=1", None], suffix) == [
        "https://n/p", "https://n/p/?x=1", None]
