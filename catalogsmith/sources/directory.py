"""The JSON product directory: stored API pages and the bulk line export.

Both deliver items shaped ``{"item": {...}, "tags": [...]}``; API pages wrap
them in ``{"items": [...]}``. Parsing happens in the JVM through variants so
that an absent key (a defect) can be told from an explicit null (allowed for
the summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG_FIELDS = "array<struct<id:string,{}:string,name:string,description:string>>"
#: What is read of an item. Members that may be absent or null stay variants, which tell the two apart.
LINE = ("struct<item:struct<name:variant,directoryId:string,locale:string,additionalFields:struct<productName:variant,"
        f"productSummary:variant,productUrl:variant,productCategory:string>>,tags:{TAG_FIELDS.format('tagNamespaceId')}>")


def _item_columns(line) -> list:
    """(name, column) of the fields of one directory item, held in the ``LINE`` struct ``line``."""
    item, text = line["item"], lambda v: F.try_variant_get(v, "$", "string")
    more = item["additionalFields"]
    tags = TAG_FIELDS.format("namespace")
    return [
        ("item_name", text(item["name"])),
        ("directory_id", item["directoryId"]),
        ("locale", item["locale"]),
        ("product_name", text(more["productName"])),
        ("product_summary", text(more["productSummary"])),
        ("product_url", text(more["productUrl"])),
        ("product_category", more["productCategory"]),
        ("summary_absent", more["productSummary"].isNull()),
        ("tags", F.coalesce(line["tags"].cast(tags), F.array().cast(tags))),
        ("has_name", item["name"].isNotNull()),
        ("has_product_name", more["productName"].isNotNull()),
        ("has_product_url", more["productUrl"].isNotNull()),
    ]


def page_items(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items, unparsable) of stored directory API pages.

    items: one row per element of each body's ``items`` array, item_pos its
    0-based position. unparsable: pages whose body is not JSON or has no
    items array, with their snapshot_id.
    """
    doc = pages.select(
        "snapshot_id", "crawl_id", "page_no",
        F.try_variant_get(F.try_parse_json("body"), "$.items", f"array<{LINE}>").alias("items"),
    )
    bad = doc.where(F.col("items").isNull()).select("snapshot_id", "crawl_id")
    items = doc.where(F.col("items").isNotNull()).select(
        "snapshot_id", "crawl_id", "page_no",
        F.posexplode("items").alias("item_pos", "line"),
    ).select(
        "snapshot_id", "crawl_id", "page_no", F.col("item_pos").cast("int").alias("item_pos"),
        *[col.alias(name) for name, col in _item_columns(F.col("line"))],
    )
    return items, bad


def feed_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the bulk export, one per distinct row_id.

    A redelivered line repeats the same row_id with identical content, so a
    hash-distinct on row_id removes it (the row_id hash spreads evenly, even
    when one product fills a tenth of the feed).
    """
    return parse_feed_lines(lines.dropDuplicates(["row_id"]))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of every feed line.

    parsed is true when the line is a JSON object holding an object
    ``item``; otherwise every parsed field is null.
    """
    # Spark moves filters on these fields below a plain projection and would parse the text anew for each
    # field they name. It doesn't move them below explode, so each line is parsed once.
    line = F.try_variant_get(F.try_parse_json("item_json"), "$", LINE)
    read = lines.select("row_id", "crawl_id", "page_no", "pos", "received_at", F.explode(F.array(line)).alias("line"))
    parsed = F.col("line.item").isNotNull()
    return read.select(
        "row_id", "crawl_id", "page_no", "pos", "received_at",
        parsed.alias("parsed"),
        *[F.when(parsed, col).alias(name) for name, col in _item_columns(F.col("line"))],
    )
