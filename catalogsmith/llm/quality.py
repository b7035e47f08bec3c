"""Keep documents by the joint verdict of weak quality rules.

No rule decides alone. Each votes good, bad or not at all, and
expectation-maximisation over all documents estimates how often each vote goes
with good and with bad text, without labels. A document is kept if its votes
make good text the likelier explanation. Everything runs as built-in column
expressions; documents are read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rule: (measure, good from, good to, bad below, bad above). Between good and bad it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0, 0.02, None, 0.1),
    "repetition": ("n_repeat_words / n_words", 0, 0.1, None, 0.3),
    "repeated_lines": ("n_dup_lines / n_lines", 0, 0.02, None, 0.2),
    "capitals": ("n_capitals / word_chars", 0, 0.08, None, 0.3),
    "word_length": ("word_chars / n_words", 3.5, 8, 2.5, 12),
    "exclamations": ("n_exclamations / n_words", 0, 0.05, None, 0.3),
    "digits": ("n_digits / word_chars", 0, 0.05, None, 0.3),
    "sentences": ("n_stops / n_words", 0.03, 0.3, 0.005, None),
}
FEWEST_WORDS = 50
MOST_REPEATED = 50  # % of the words
#: Log odds that votes add in the first round.
FIRST_GOOD, FIRST_BAD = 0.4, -3.5
#: A rule votes against good text at most this often, else kinds of bad text would swap sides.
FALSE_ALARMS = 0.02
#: The rounds end when no log odds move by more than this.
SETTLED = 1e-3


def _count(characters: str) -> Column:
    """How many characters of the text are among these."""
    return (F.char_length("text") - F.char_length(F.translate("text", characters, ""))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts behind the rules, one row per document; a null text has no words.

    Repeated words are counted inside the row: the hash and place of every
    three-word window share one number, so that sorting the numbers brings equal
    windows together. Their words are then compared.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, f"[{WHITE_SPACE}]+")).alias("words"),
        F.char_length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count(SYMBOLS).alias("n_symbols"), _count(UPPER).alias("n_capitals"), _count("!").alias("n_exclamations"),
        _count("0123456789").alias("n_digits"), _count(".?").alias("n_stops"))
    counted = read.select(
        "*", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        F.length(F.bin(F.size("words"))).alias("bits")).drop("lines")
    hashed = counted.withColumn("runs", F.expr("""if(n_words < 3, array(), transform(
        sequence(0, cast(n_words as int) - 3), i -> xxhash64(hashes[i], hashes[i + 1], hashes[i + 2])))""")).drop("hashes")
    # Most texts repeat nothing and are done here.
    windows = hashed.withColumn("windows", F.expr("""if(size(array_distinct(runs)) = size(runs), array(),
        sort_array(transform(runs, (x, i) -> shiftleft(x, bits) | i)))""")).drop("runs")
    place = "cast({} & (shiftleft(1L, bits) - 1) as int)"
    same = ("(shiftrightunsigned(x, bits) = shiftrightunsigned(get(windows, {0}), bits) and "
            f"slice(words, {place.format('x')} + 1, 3) = slice(words, {place.format('get(windows, {0})')} + 1, 3))")
    repeated = windows.withColumn("places", F.expr(
        f"sort_array(transform(filter(windows, (x, k) -> coalesce({same.format('k - 1')}, false) "
        f"or coalesce({same.format('k + 1')}, false)), x -> {place.format('x')}))")).drop("windows", "words", "bits")
    return repeated.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0L, (a, x) -> a + x)"
    )).drop("places")


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no opinion, by rule."""
    out = {}
    for name, (ratio, low, high, below, above) in RULES.items():
        top, bottom = ratio.split(" / ")
        value = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        bad = F.lit(False)
        if below is not None:
            bad |= value < below
        if above is not None:
            bad |= value > above
        out[name] = F.when(bad, -1).when(value.between(low, high), 1).otherwise(0)
    return out


def posterior(weights: dict[str, dict[int, float]], prior: float) -> Column:
    """Probability of good text; ``weights`` holds the log odds that each vote of a rule adds."""
    odds = F.lit(prior)
    for rule, by_vote in weights.items():
        odds += F.when(F.col(rule) == 1, by_vote[1]).when(F.col(rule) == -1, by_vote[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: list[tuple[tuple[int, ...], int]], rules: list[str]) -> tuple[dict[str, dict[int, float]], float]:
    """Log odds of every vote and of good text before any vote, by expectation-maximisation.

    ``patterns`` lists each combination of votes with its number of documents:
    3 ** len(rules) entries at most, however large the corpus. A rule that
    abstains says nothing. The first guess trusts a bad vote more than a good one.
    """
    weights, prior = {r: {1: FIRST_GOOD, -1: FIRST_BAD} for r in rules}, 0.0
    before: list[float] = []
    while True:
        # Documents per rule and vote, split into good and bad; one of each is added, so no share is 0.
        split = {r: {1: [1.0, 1.0], -1: [1.0, 1.0]} for r in rules}
        good = bad = 1.0
        for votes_, n in patterns:
            odds = prior + sum(weights[r][v] for r, v in zip(rules, votes_) if v)
            share = 1 / (1 + math.exp(-max(min(odds, 700), -700)))
            good, bad = good + n * share, bad + n * (1 - share)
            for r, v in zip(rules, votes_):
                if v:
                    split[r][v][0] += n * share
                    split[r][v][1] += n * (1 - share)
        prior = math.log(good / bad)
        for r in rules:
            (a, b), (c, d) = split[r][1], split[r][-1]
            in_good, in_bad = min(c / (a + c), FALSE_ALARMS), max(d / (b + d), 2 * FALSE_ALARMS)
            weights[r] = {1: math.log((1 - in_good) / (1 - min(in_bad, 0.999))), -1: math.log(in_good / in_bad)}
        now = [prior, *(w for r in rules for w in weights[r].values())]
        if before and max(abs(x - y) for x, y in zip(now, before)) < SETTLED:
            return weights, prior
        before = now


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, votes, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Documents with fewer than 50 words, or more than half of them in repeated
    windows, fail before any vote. Null and empty texts have no words and fail.
    Repeated rows are judged each for itself; columns other than doc_id and
    text are not read.
    """
    rules = list(RULES)
    measured = cut_lineage(measure(docs).withColumns(votes()))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    patterns = [(tuple(r)[:-1], r["n"]) for r in
                measured.where(~failed).groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()]
    return measured.withColumns({"base_failed": failed, "quality": posterior(*estimate(patterns, rules))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
