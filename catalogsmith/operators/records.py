"""Service records: categories, tags, merging, curated rows and numbering.

A record has the shared six fields ``id, name, summary, url, categories,
tags``. Document order is explicit: every extracted listing carries ``seq``
(its page_no, then position), so "first", "last" and "in page order" never
depend on physical row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsmith.functions import text as X
from catalogsmith.operators.ordering import number_in_groups

RECORD_FIELDS = ["id", "name", "summary", "url", "categories", "tags"]
CATEGORY = "struct<id:string,name:string>"


# ------------------------------------------------------------ directory
def directory_categories(tags, product_category, namespace):
    """(categories, defect) of a directory item.

    Tags in the category namespace give {key of tag name, tag description},
    sorted by id stably (equal ids keep array order), repeats kept. With no
    such tag the single {key of product category, product category} is used;
    if that is null, or a category tag has no name, the item is defective.
    """
    cats = F.filter(tags, lambda t: t["namespace"] == namespace)
    keyed = F.transform(
        cats, lambda t, i: F.struct(X.key_from_name(t["name"]).alias("id"), i.alias("i"),
                                    t["description"].alias("name"))
    )
    ordered = F.transform(F.array_sort(keyed),
                          lambda c: F.struct(c["id"].alias("id"), c["name"].alias("name")))
    fallback = F.array(F.struct(X.key_from_name(product_category).alias("id"),
                                product_category.alias("name")))
    unnamed = F.exists(cats, lambda t: t["name"].isNull())
    none = F.size(cats) == 0
    defect = F.coalesce(unnamed, F.lit(False)) | (none & product_category.isNull())
    categories = F.when(defect, F.lit(None)).when(none, fallback).otherwise(ordered)
    return categories, defect


def directory_tags(prefix, item_name, categories):
    """Platform, service and one tag per category, sorted in code-point order."""
    service = X.key_from_name(F.concat(prefix, F.lit("/service/"), item_name))
    per_category = F.transform(categories,
                               lambda c: F.concat(prefix, F.lit("/category/"), c["id"]))
    return F.array_sort(F.concat(F.array(F.concat(prefix, F.lit("/platform")), service),
                                 per_category))


def directory_records(items: DataFrame) -> DataFrame:
    """Project directory items onto records.

    ``items`` needs item_name, product_name, product_summary (markup),
    product_url, product_category, tags and the settings tag_prefix,
    category_namespace and tracking_suffix. Adds id, name, summary, url,
    categories, tags and category_defect.
    """
    from catalogsmith.operators.extract import html_to_text
    from catalogsmith.session import ship_package

    ship_package(items.sparkSession)
    categories, defect = directory_categories(
        F.col("tags"), F.col("product_category"), F.col("category_namespace"))
    return (
        items.withColumn("category_defect", defect)
        .withColumn("categories", categories)
        .withColumn("tags", F.when(~F.col("category_defect"), directory_tags(
            F.col("tag_prefix"), F.col("item_name"), F.col("categories"))))
        .withColumn("id", X.key_from_name(F.concat(F.col("tag_prefix"), F.lit("/"),
                                                   F.col("item_name"))))
        .withColumn("name", F.col("product_name"))
        .withColumn("summary", html_to_text(F.col("product_summary")))
        .withColumn("url", X.strip_tracking(F.col("product_url"), F.col("tracking_suffix")))
    )


def directory_item_kept():
    """True for items of the configured directory and locale not tagged as
    excluded. Needs the settings _cfg_directory_id, _cfg_locale and
    excluded_tags. A null directoryId or locale fails; a missing tag list
    passes."""
    ids = F.transform("tags", lambda t: t["id"])
    excluded = F.coalesce(F.arrays_overlap(ids, F.col("excluded_tags")), F.lit(False))
    return F.coalesce(
        (F.col("directory_id") == F.col("_cfg_directory_id"))
        & (F.col("locale") == F.col("_cfg_locale")) & ~excluded,
        F.lit(False))


def keep_directory_items(items: DataFrame) -> DataFrame:
    """Items kept by ``directory_item_kept``."""
    return items.where(directory_item_kept())


# ---------------------------------------------------------------- merge
def merge_listings(listings: DataFrame, distinct_categories: bool = False) -> DataFrame:
    """Merge repeated listings of a crawl into one entry per key.

    The first listing (smallest seq) supplies name, summary and url; every
    listing appends its category in listing order, repeats kept. With
    ``distinct_categories`` each category id is kept once, at its first
    position and with its first name.

    Partial aggregation runs before the shuffle. For distinct categories the
    listings are first reduced to one row per (crawl, key, category id), so
    a product that is on a tenth of all cards adds one row per category, not
    one per card.
    """
    keys = ["crawl_id", "key"]
    first = listings.groupBy(*keys).agg(
        F.min_by(F.struct("name", "summary", "url"), "seq").alias("first"),
        F.min("seq").alias("seq"),
        F.count(F.lit(1)).cast("int").alias("n_listings"),
    )
    if distinct_categories:
        per_cat = listings.groupBy(*keys, F.col("category")["id"].alias("_cid")).agg(
            F.min_by("category", "seq").alias("category"), F.min("seq").alias("cseq"))
    else:
        per_cat = listings.select(*keys, "category", F.col("seq").alias("cseq"))
    cats = per_cat.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cseq", "category"))),
                    lambda x: x["category"]).alias("categories"))
    return first.join(cats, keys, "inner").select(
        *keys, "seq", F.col("first.name").alias("name"), F.col("first.summary").alias("summary"),
        F.col("first.url").alias("url"), "categories", "n_listings",
    )


def dedup_last_wins(records: DataFrame, keys=("crawl_id", "id")) -> DataFrame:
    """Keep, per key, only the record of the last listing in seq order.

    The last record replaces earlier ones whole. ``copies`` counts them.
    """
    cols = [c for c in records.columns if c not in keys]
    return records.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), "seq").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    ).select(*keys, "_last.*", "copies")


# ----------------------------------------------------- curated and order
def append_curated(extracted: DataFrame, curated: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """UNION ALL of extracted and curated records, never merged on id.

    Both sides carry crawl_id, the record fields and what orders them: extracted
    rows ``seq`` (merge order), curated rows ``idx`` (array order). The other of
    the two is null. Adds origin.
    """
    return extracted.select("crawl_id", *fields, F.lit("extracted").alias("origin"), "seq").unionByName(
        curated.select("crawl_id", *fields, F.lit("curated").alias("origin"), F.col("idx").cast("int")), allowMissingColumns=True)


def number_extracted(records: DataFrame) -> DataFrame:
    """``records`` of append_curated with idx, the 0-based position within crawl and origin, on extracted rows too."""
    extracted = number_in_groups(records.where("origin = 'extracted'").drop("idx"), "crawl_id", "seq", name="idx")
    return extracted.unionByName(records.where("origin = 'curated'"))


def number_catalog(records: DataFrame) -> DataFrame:
    """pos = 1-based rank by id within the crawl in code-point order, stably.

    Ties: extracted rows before curated rows, each in their own order. A null id
    sorts first. Spark compares strings by their UTF-8 bytes, which is code-point
    order. No task holds a whole crawl, so a bulk export may have any size.
    """
    ranked = records.withColumn("_curated", F.col("origin").eqNullSafe("curated"))
    own = [c for c in ("seq", "idx") if c in records.columns]
    return number_in_groups(ranked, "crawl_id", "id", "_curated", *own, name="pos").withColumn(
        "pos", F.col("pos") + 1).drop("_curated")
