"""The closest text in every other group, by the cosine of weighted words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogsmith.functions.text import case_fold
from catalogsmith.session import cut_lineage

#: Texts per word and group that are tried first. More of them raise the first score found, which then rules out more of the rest.
CHAMPIONS = 16
_WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Room for rounding when a bound is held against a score.
_NEARLY = 1 - 1e-9


def word_vectors(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, vectors) of ``texts``, which have grp, id and text.

    Rows of a group with the same words, in any order, share one entry: members
    has grp, id and entry, vectors has grp, entry, word and u, the word's share
    in a vector of length 1. A word weighs its occurrences times ln(rows / rows with
    it), so words that all rows have weigh nothing and are left out.
    """
    words = F.array_sort(F.regexp_extract_all(case_fold(F.coalesce("text", F.lit(""))), F.lit(_WORD), F.lit(0)))
    rows = cut_lineage(texts.select("grp", "id", words.alias("words")).withColumn("entry", F.sha2(F.array_join("words", " "), 256)))
    total = rows.count()
    entries = rows.groupBy("grp", "entry").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("copies"))
    counts = entries.select("grp", "entry", "copies", F.explode("words").alias("word")).groupBy("grp", "entry", "word").agg(
        F.count(F.lit(1)).alias("tf"), F.first("copies").alias("copies"))
    spread = counts.groupBy("word").agg(F.sum("copies").alias("n")).where(F.col("n") < total).withColumn(
        "idf", F.log(F.lit(total) / F.col("n")))
    weighed = counts.join(spread, "word").select("grp", "entry", "word", (F.col("tf") * F.col("idf")).alias("w"))
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("grp", "entry")))
    return rows.select("grp", "id", "entry"), cut_lineage(weighed.select("grp", "entry", "word", (F.col("w") / length).alias("u")))


def candidate_pairs(vectors: DataFrame) -> DataFrame:
    """(grp, entry, other, candidate): every pair that can hold an entry's greatest cosine in another group.

    The texts in which a word weighs most are tried first; their score is one that
    the best must reach. An entry's words are then taken by the most that each can
    add to a score in the other group. A text first met at some word shares none of those
    before it, so its score is at most that word's part plus what the words after it can
    add. Lists of words that can't reach the score are never read, and in the others
    only texts that can are met.
    """
    lists = vectors.select(F.col("grp").alias("other"), F.col("entry").alias("candidate"), "word", F.col("u").alias("v"))
    peaks = lists.groupBy("other", "word").agg(F.max("v").alias("peak"))
    asked = vectors.join(peaks, "word").where("grp != other")
    place = F.row_number().over(Window.partitionBy("other", "word").orderBy(F.col("v").desc()))
    champions = lists.withColumn("place", place).where(F.col("place") <= CHAMPIONS).drop("place")
    pair = ["grp", "entry", "other"]
    reached = asked.join(champions, ["other", "word"]).groupBy(*pair, "candidate").agg(F.sum(F.col("u") * F.col("v")).alias("score")).groupBy(
        *pair).agg((F.max("score") * _NEARLY).alias("reached"))
    after = Window.partitionBy(*pair).orderBy((F.col("u") * F.col("peak")).desc(), "word").rowsBetween(1, Window.unboundedFollowing)
    bounded = asked.join(reached, pair).withColumns({
        "rest": F.coalesce(F.sum(F.col("u") * F.col("peak")).over(after), F.lit(0.0)),
        "rest_length": F.sqrt(F.coalesce(F.sum(F.col("u") * F.col("u")).over(after), F.lit(0.0)))})
    # What the later words add is also at most the product of both vectors' lengths without this word.
    others = F.least("rest", F.col("rest_length") * F.sqrt(F.greatest(F.lit(0.0), 1 - F.col("v") * F.col("v"))))
    return bounded.where(F.col("u") * F.col("peak") + F.col("rest") >= F.col("reached")).join(lists, ["other", "word"]).where(
        F.col("u") * F.col("v") + others >= F.col("reached")).select(*pair, "candidate").distinct()


def closest_in_other_groups(texts: DataFrame) -> DataFrame:
    """(grp, id, other, match_id, similarity) for each row of ``texts`` and other group that shares a word with it.

    ``texts`` has grp, id and text; (grp, id) is unique. similarity is the greatest cosine
    in the other group and match_id the smallest id among the rows of one text that attains it. A
    null text counts as empty, and rows without words match nothing.
    """
    members, vectors = word_vectors(texts)
    whole = vectors.groupBy("grp", "entry").agg(F.map_from_entries(F.collect_list(F.struct("word", "u"))).alias("vector"))
    pairs = candidate_pairs(vectors).join(whole, ["grp", "entry"]).join(
        whole.select(F.col("grp").alias("other"), F.col("entry").alias("candidate"), F.col("vector").alias("theirs")), ["other", "candidate"])
    cosine = F.aggregate(F.map_entries("vector"), F.lit(0.0), lambda total, x: total + x["value"] * F.coalesce(
        F.try_element_at("theirs", x["key"]), F.lit(0.0)))
    best = pairs.select("grp", "entry", "other", "candidate", F.least(cosine, F.lit(1.0)).alias("similarity")).groupBy("grp", "entry", "other").agg(
        F.max(F.struct("similarity", "candidate")).alias("best"))
    named = members.groupBy(F.col("grp").alias("other"), F.col("entry").alias("candidate")).agg(F.min("id").alias("match_id"))
    return members.join(best.select("grp", "entry", "other", "best.*"), ["grp", "entry"]).join(named, ["other", "candidate"]).select(
        "grp", "id", "other", "match_id", "similarity")
