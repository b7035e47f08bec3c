"""Data-quality checks on catalog records.

``schema_violations`` checks each record's keys and JSON types against the
shared record schema under two profiles; ``service_tag_violations`` checks
what every published service must carry; ``category_tag_mismatch`` compares
category tags with categories. All work on the raw variant of each record,
which tells an absent key from a null and from a mistyped value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required keys per profile; the expected JSON type of each record field.
PROFILES = {
    "base": ["id", "name", "categories", "tags"],
    "full": ["id", "name", "summary", "url", "categories", "tags"],
}
FIELD_TYPES = {"id": "STRING", "name": "STRING", "summary": "STRING", "url": "STRING",
               "categories": "ARRAY", "tags": "ARRAY"}
VIOLATION = "struct<rule:string,path:string>"


def _member(v, key: str):
    return F.variant_get(v, f"$.{key}", "variant")


def _is(v, type_name: str):
    return F.coalesce(F.schema_of_variant(v).startswith(type_name), F.lit(False))


def _violation(cond, rule: str, path) -> F.Column:
    path = path if isinstance(path, F.Column) else F.lit(path)
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), path.alias("path")))


def _record_checks(rec, required: list[str]) -> F.Column:
    checks = []
    for key, typ in FIELD_TYPES.items():
        m = _member(rec, key)
        if key in required:
            checks.append(_violation(m.isNull(), "required", key))
        checks.append(_violation(m.isNotNull() & ~_is(m, typ), "type", key))
    cats = F.try_variant_get(_member(rec, "categories"), "$", "array<variant>")

    def category_checks(e, i):
        at = F.concat(F.lit("categories["), i.cast("string"), F.lit("]"))
        obj = _is(e, "OBJECT")
        out = [_violation(~obj, "type", at)]
        for k in ("id", "name"):
            m = F.variant_get(e, f"$.{k}", "variant")
            sub = F.concat(at, F.lit(f".{k}"))
            out.append(_violation(obj & m.isNull(), "required", sub))
            out.append(_violation(obj & m.isNotNull() & ~_is(m, "STRING"), "type", sub))
        return F.array(*out)

    tags = F.try_variant_get(_member(rec, "tags"), "$", "array<variant>")

    def tag_check(e, i):
        at = F.concat(F.lit("tags["), i.cast("string"), F.lit("]"))
        return F.array(_violation(~_is(e, "STRING"), "type", at))

    nested = F.concat(
        F.flatten(F.coalesce(F.transform(cats, category_checks),
                             F.array().cast(f"array<array<{VIOLATION}>>"))),
        F.flatten(F.coalesce(F.transform(tags, tag_check),
                             F.array().cast(f"array<array<{VIOLATION}>>"))),
    )
    all_checks = F.concat(F.array(*checks), nested)
    not_object = F.array(_violation(F.lit(True), "type", ""))
    return F.filter(F.when(_is(rec, "OBJECT"), all_checks).otherwise(not_object),
                    lambda x: x.isNotNull())


def schema_violations(records: DataFrame) -> DataFrame:
    """One row per (file_id, idx, profile, rule, path) violation.

    ``records`` holds file_id, idx and ``rec`` (the record's variant), as
    produced by ``sources.catalog_files.record_rows``. Extra keys are
    allowed; every array element is checked, not only the first.
    """
    per_profile = [
        F.struct(F.lit(name).alias("profile"), _record_checks(F.col("rec"), req).alias("v"))
        for name, req in PROFILES.items()
    ]
    rows = records.select("file_id", "idx", F.explode(F.array(*per_profile)).alias("p"))
    return rows.select("file_id", "idx", "p.profile", F.explode("p.v").alias("x")).select(
        "file_id", "idx", "profile", "x.rule", "x.path")


def supplement_violations(records: DataFrame) -> DataFrame:
    """One row per violation of a hand-written record: file_id, idx, rule, path, source, id.

    ``records`` holds source, tag_prefix, id and ``rec`` besides file_id and idx. To the
    checks of the base profile come empty lists (rule 'empty') and, for lists with tags,
    a missing platform, service or category tag of the source (rules 'platform_tag',
    'service_tag' and 'category_tag', all at path 'tags').
    """
    lists = {key: F.try_variant_get(_member(F.col("rec"), key), "$", "array<variant>") for key in ("categories", "tags")}
    empty = [_violation(F.size(x) == 0, "empty", key) for key, x in lists.items()]
    tags = F.transform(F.filter(lists["tags"], lambda x: _is(x, "STRING")), lambda x: F.try_variant_get(x, "$", "string"))
    has = lambda part: F.exists(tags, lambda x: x.startswith(F.concat("tag_prefix", F.lit(part))))
    found = {"platform_tag": F.array_contains(tags, F.concat("tag_prefix", F.lit("/platform"))),
             "service_tag": has("/service/"), "category_tag": has("/category/")}
    missing = [_violation((F.size(lists["tags"]) > 0) & ~F.coalesce(x, F.lit(False)), rule, "tags") for rule, x in found.items()]
    more = F.filter(F.array(*empty, *missing), lambda x: x.isNotNull())
    return records.select("file_id", "idx", "source", "id", F.explode(F.concat(_record_checks(F.col("rec"), PROFILES["base"]), more)).alias("x")).select(
        "file_id", "idx", "x.rule", "x.path", "source", "id")


SERVICE_KEYS = ["id", "name", "summary", "url", "categories", "tags"]


def service_tag_violations(records: DataFrame) -> DataFrame:
    """One row per (file_id, idx, check) a published service fails.

    Checks: 'key:<name>' for each of the six keys (null counts as present);
    'categories' (a non-empty array), 'category_fields' (every element has
    id and name keys); 'tags' (a non-empty array), 'platform_tag',
    'service_tag', 'category_tag' (with the source's tag prefix p). A check
    whose input is missing or not an array is not evaluated.
    """
    rec, p = F.col("rec"), F.col("tag_prefix")
    out = []
    for key in SERVICE_KEYS:
        out.append(F.when(_member(rec, key).isNull(), F.lit(f"key:{key}")))
    cats = F.try_variant_get(_member(rec, "categories"), "$", "array<variant>")
    out.append(F.when(F.coalesce(F.size(cats), F.lit(0)) == 0, F.lit("categories")))
    fields_ok = F.forall(cats, lambda e: F.variant_get(e, "$.id", "variant").isNotNull()
                         & F.variant_get(e, "$.name", "variant").isNotNull())
    out.append(F.when(cats.isNotNull() & ~F.coalesce(fields_ok, F.lit(False)),
                      F.lit("category_fields")))
    tags = F.try_variant_get(_member(rec, "tags"), "$", "array<string>")
    out.append(F.when(F.coalesce(F.size(tags), F.lit(0)) == 0, F.lit("tags")))
    has = tags.isNotNull()
    platform = F.coalesce(F.array_contains(tags, F.concat(p, F.lit("/platform"))), F.lit(False))
    out.append(F.when(has & ~platform, F.lit("platform_tag")))
    for check, part in (("service_tag", "/service/"), ("category_tag", "/category/")):
        ok = F.coalesce(F.exists(tags, lambda x: x.startswith(F.concat(p, F.lit(part)))),
                        F.lit(False))
        out.append(F.when(has & ~ok, F.lit(check)))
    failed = F.filter(F.array(*out), lambda x: x.isNotNull())
    return records.select("file_id", "idx", F.explode(failed).alias("check"))


def category_tag_mismatch(records: DataFrame) -> DataFrame:
    """Records whose category tags do not match their categories.

    Expected tags: for each category id c, c itself if it already starts
    with 'p/category/', else 'p/category/' + c. missing: expected tags not
    among the tags; extra: category tags not expected.
    """
    p = F.col("tag_prefix")
    prefix = F.concat(p, F.lit("/category/"))
    ids = F.filter(F.transform("categories", lambda c: c["id"]), lambda x: x.isNotNull())
    expected = F.transform(ids, lambda c: F.when(c.startswith(prefix), c)
                           .otherwise(F.concat(prefix, c)))
    tags = F.filter("tags", lambda x: x.isNotNull())
    actual = F.filter(tags, lambda x: x.startswith(prefix))
    rows = records.where(F.col("categories").isNotNull() & F.col("tags").isNotNull()).select(
        "file_id", "idx", "id",
        F.array_sort(F.array_except(expected, tags)).alias("missing"),
        F.array_sort(F.array_except(actual, expected)).alias("extra"),
    )
    return rows.where((F.size("missing") > 0) | (F.size("extra") > 0))
