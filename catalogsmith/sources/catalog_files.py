"""Catalog file versions: parse JSON-array bodies into record rows.

Each ``catalog_files`` row is one written version of a file: a published or
hand-kept catalog (``data/<name>.json``) or a curated supplement
(``custom-services/<source>.json``). Bodies are parsed in the JVM into
variants, which tell an absent key from an explicit null and from a value of
the wrong type, so the same parse serves reading, validation and reports.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORY_ARRAY = "array<struct<id:string,name:string>>"
CURATED_PREFIX = "custom-services/"
PUBLISHED_PREFIX = "data/"


def _get(v, key: str):
    """The member ``key`` as a variant; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{key}", "variant")


def _type(v):
    """Variant type name of a value: 'STRING', 'BIGINT', 'OBJECT<...>', ..."""
    return F.schema_of_variant(v)


def _string_only(v, key: str):
    value = _get(v, key)
    return F.when(_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number_ids(bodies: pa.Array) -> pa.Array:
    """Per record of a JSON array, its id as written if that is a number, else null."""

    class Number(str):
        pass

    out = []
    for body in bodies.to_pylist():
        records = json.loads(body, parse_int=Number, parse_float=Number) if body else None
        ids = [r.get("id") if isinstance(r, dict) else None for r in records or []]
        out.append(None if records is None else [str(x) if isinstance(x, Number) else None for x in ids])
    return pa.array(out, pa.list_(pa.string()))


def parse_versions(files: DataFrame) -> DataFrame:
    """Add ``records`` (array of variants) and ``state`` to each file version.

    state: 'missing' (null body), 'unparsable' (not a JSON array), 'empty'
    (an empty array) or 'ok'.
    """
    arr = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    # A variant holds numbers by value. Bodies with number ids, which are few, are read for their text.
    ids = F.arrow_udf(_number_ids, "array<string>")(F.when(F.col("body").rlike(r'"id"\s*:\s*-?\d') & arr.isNotNull(), F.col("body")))
    return files.withColumns({"records": arr, "number_ids": ids}).withColumn(
        "state",
        F.when(F.col("body").isNull(), "missing")
        .when(F.col("records").isNull(), "unparsable")
        .when(F.size("records") == 0, "empty")
        .otherwise("ok"),
    )


def record_rows(parsed: DataFrame, keep=("file_id", "path", "kind")) -> DataFrame:
    """One row per array element of every readable version.

    idx is the 0-based array position. ``rec`` keeps the raw variant for
    checks that need the original types. Identical records and repeated ids
    all stay.
    """
    rows = parsed.where(F.col("records").isNotNull()).select(
        *keep, F.posexplode(F.arrays_zip("records", F.coalesce("number_ids", F.array().cast("array<string>")).alias("ids")))
        .alias("idx", "both")
    ).select(*keep, "idx", F.col("both.records").alias("rec"), F.col("both.ids").alias("number_id"))
    rec = F.col("rec")
    return rows.select(
        *keep,
        F.col("idx").cast("int").alias("idx"),
        F.coalesce("number_id", F.try_variant_get(_get(rec, "id"), "$", "string")).alias("id"),
        _string_only(rec, "name").alias("name"),
        _string_only(rec, "summary").alias("summary"),
        _string_only(rec, "url").alias("url"),
        F.try_variant_get(_get(rec, "categories"), "$", CATEGORY_ARRAY).alias("categories"),
        F.try_variant_get(_get(rec, "tags"), "$", "array<string>").alias("tags"),
        _get(rec, "tags").isNotNull().alias("has_tags"),
        (_type(_get(rec, "id")) == "STRING").alias("id_is_string"),
        "rec",
    )


def read_catalog_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, unreadable): record rows of every version that parses as a
    JSON array, and the versions that do not, with file_id, path and state."""
    parsed = parse_versions(files)
    bad = parsed.where(F.col("records").isNull()).select("file_id", "path", "state")
    return record_rows(parsed), bad


def current_versions(files: DataFrame) -> DataFrame:
    """The current version of every path: greatest written_at, ties larger file_id.

    The choice is made on slim columns; only the chosen versions' bodies are
    carried on.
    """
    latest = files.groupBy("path").agg(
        F.max(F.struct("written_at", "file_id")).getField("file_id").alias("file_id"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    return files.join(latest, ["path", "file_id"], "inner")


def curated_as_of(crawls: DataFrame, files: DataFrame) -> DataFrame:
    """Per crawl, the curated supplement version in force when it started.

    That is the latest version of ``custom-services/<source>.json`` written
    at or before the crawl's started_at (ties: larger file_id). Crawls and
    file versions are merged into one timeline per path and the last version
    seen is carried forward, an as-of join that never pairs a crawl with
    every older version. Crawls with no such version get a null file_id.
    """
    versions = files.where(F.col("path").startswith(CURATED_PREFIX)).select(
        "path", F.col("written_at").alias("t"), F.lit(0).alias("is_crawl"),
        "file_id", F.lit(None).cast("long").alias("crawl_id"),
    )
    starts = crawls.select(
        F.concat(F.lit(CURATED_PREFIX), "source", F.lit(".json")).alias("path"),
        F.col("started_at").alias("t"), F.lit(1).alias("is_crawl"),
        F.lit(None).cast("long").alias("file_id"), "crawl_id",
    )
    w = Window.partitionBy("path").orderBy("t", "is_crawl", "file_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = versions.unionByName(starts).withColumn(
        "as_of_file_id", F.last("file_id", ignorenulls=True).over(w)
    )
    return timeline.where("is_crawl = 1").select(
        "crawl_id", "path", F.col("as_of_file_id").alias("file_id")
    )


def curated_for_crawls(crawls: DataFrame, files: DataFrame):
    """(records, failures) of the curated supplement of every crawl.

    records: crawl_id, idx and the six record fields, as the file holds them.
    failures: crawl_id of crawls whose supplement is not a JSON array or holds
    a record without a string id. A missing version or a null body adds
    nothing and is not a failure.
    """
    chosen = curated_as_of(crawls, files).where(F.col("file_id").isNotNull())
    used = files.join(chosen.select("file_id").distinct(), "file_id", "left_semi")
    parsed = parse_versions(used)
    rows = record_rows(parsed, keep=("file_id",))
    bad_files = parsed.where(F.col("state") == "unparsable").select("file_id")
    bad_ids = rows.where(~F.coalesce("id_is_string", F.lit(False))).select("file_id")
    bad = bad_files.unionByName(bad_ids).distinct()
    failures = chosen.join(bad, "file_id", "inner").select("crawl_id").distinct()
    records = chosen.join(rows, "file_id", "inner").select(
        "crawl_id", "idx", "id", "name", "summary", "url", "categories", "tags"
    )
    return records, failures
