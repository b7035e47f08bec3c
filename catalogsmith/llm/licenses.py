"""Find licence notices and identifier tags in documents.

One Aho-Corasick automaton reads each text once for all notice phrases and for
the identifier tag. What follows a tag is a licence expression such as
``MIT OR (Apache-2.0 AND BSD-3-Clause)``; a shunting-yard parser puts it into
postfix order and evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import NOT_ALPHANUMERIC, chunks, prepare

#: Phrases counted as licence notices, with their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More phrases that name a licence or a condition, with their labels.
FURTHER_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"

#: How sure a find is: a tag is written for machines, a phrase may be mentioned in passing.
TAG_SCORE, PHRASE_SCORE = 1.0, 0.8

_RANK = {"or": 1, "and": 2, "with": 3}
_EXPRESSION = re.compile(r"(?i:spdx-license-identifier)[ \t]*:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*|\S")
_WORDS = bytes.maketrans(NOT_ALPHANUMERIC + bytes(range(65, 91)), b" " * len(NOT_ALPHANUMERIC) + bytes(range(97, 123)))

SCAN = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, labels array<string>, expressions array<string>, score double")


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, lower case; [] if it is not well formed.

    ``with`` binds tightest, then ``and``, then ``or``. Comment ends and other
    text after a complete expression are left out.
    """
    out: list[str] = []
    held: list[str] = []
    operand = True  # an identifier or an opening bracket must come next
    for token in map(str.lower, _TOKEN.findall(expression)):
        if operand and token == "(":
            held.append(token)
        elif operand:
            if token in _RANK or not token[0].isalnum():
                return []
            out.append(token)
            operand = False
        elif token in _RANK:
            while held and held[-1] != "(" and _RANK[held[-1]] >= _RANK[token]:
                out.append(held.pop())
            held.append(token)
            operand = True
        elif token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        else:
            break
    if operand or "(" in held:
        return []
    return out + held[::-1]


def evaluate(steps: list[str]) -> tuple[list[str], str]:
    """(alternatives, canonical text) of a postfix expression.

    Each alternative is one way to comply: the licences that then apply
    together, joined by ``&``. ``or`` adds alternatives, ``and`` combines them,
    and ``with`` ties an exception to its licence. Their number can double with each
    ``and``, so this is for single expressions; scans only write the canonical text.
    """
    stack: list[set[frozenset[str]]] = []
    for step in steps:
        if step not in _RANK:
            stack.append({frozenset([step])})
            continue
        right, left = stack.pop(), stack.pop()
        if step == "or":
            stack.append(left | right)
        elif step == "and":
            stack.append({x | y for x in left for y in right})
        else:
            exception = next(iter(next(iter(right))))
            stack.append({frozenset(f"{licence} with {exception}" for licence in x) for x in left})
    return sorted("&".join(sorted(x)) for x in stack[0]), canonical(steps)


def canonical(steps: list[str]) -> str:
    """A postfix expression with brackets around each of its parts."""
    stack: list[str] = []
    for step in steps:
        if step in _RANK:
            b, a = stack.pop(), stack.pop()
            step = f"({a} {step} {b})"
        stack.append(step)
    return stack[0].removeprefix("(").removesuffix(")") if len(steps) > 1 else stack[0]


@lru_cache(maxsize=1)
def automaton():
    """All notice phrases and the tag, each between single spaces."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **FURTHER_NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None) -> tuple:
    """(words, notices, first and last notice word, labels of notices, all labels, expressions, score)."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(_WORDS).split()
    # Byte for byte: the automaton sees one character per byte and single spaces between words.
    plain = f" {b' '.join(words).decode('latin-1')} "
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    expressions: list[str] = []
    score = 0.0
    at = word = 0  # a place in the text and the words before it, counted on from match to match
    for end, phrase in automaton().iter(plain):
        if phrase == TAG:
            continue
        score = max(score, PHRASE_SCORE)
        if phrase in NOTICES:
            start = end - len(phrase) - 1
            word += plain.count(" ", at, start) - plain.count(" ", start, at)
            at = start
            starts.append(word)
            base.add(NOTICES[phrase])
        labels.add(NOTICES.get(phrase) or FURTHER_NOTICES[phrase])
    if f" {TAG} " in plain:
        for written in _EXPRESSION.findall(text):
            if steps := postfix(written):
                expressions.append(canonical(steps))
                labels.update(x for i, x in enumerate(steps) if x not in _RANK and steps[i + 1: i + 2] != ["with"])
                score = TAG_SCORE
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            sorted(base), sorted(labels), expressions, score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its notices, labels and licence expressions.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, expressions, score. Word numbers start at 0 and are null without a
    notice. A null text has no words. Repeated rows are scanned each for
    itself; columns other than doc_id and text are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            found = [scan_text(text) for text in part.column("text").to_pylist()]
            kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 3 + [pa.float64()]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "expressions", "score"]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))], ["doc_id", *names])

    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCAN)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document, labels as comma-joined text."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels", "expressions")}
    return found.withColumns(joined)
