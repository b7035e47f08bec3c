"""Named jobs over a data root: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the stored tables (crawls, snapshots,
directory_items, catalog_files, lookups). These jobs expose every stage of
the catalog build on its own, from parsed pages and cleaned fields to merged
listings and validated catalog files, so each can be inspected, tested and
scheduled separately.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.functions import text as X
from catalogsmith.operators import extract as E
from catalogsmith.operators import quality as Q
from catalogsmith.operators import records as R
from catalogsmith.plans import catalogs as P
from catalogsmith.plans import refresh
from catalogsmith.session import bounded_broadcast, cut_lineage, published_path
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources import config as C
from catalogsmith.sources import directory as D
from catalogsmith.sources.outputs import report, stored
from catalogsmith.sources.snapshots import pages_with_settings
from catalogsmith.sources.tables import Tables

LAYOUT_SOURCE = {"section_cards": "stratus", "sibling_cards": "cirrus",
                 "grouped_lists": "suite", "grid_cards": "ember"}


# ------------------------------------------------------------------ pages
def layout_pages(t: Tables, layout: str, empty_denylists: bool = False) -> DataFrame:
    """Every stored page of a layout that its extractor reads.

    Status 200 with a body; card-grid pages are read whatever their status.
    """
    s = t.snapshots.where((F.col("layout") == layout) & F.col("body").isNotNull())
    if layout != "grid_cards":
        s = s.where(F.col("status") == 200)
    return pages_with_settings(s, t.lookups, empty_denylists)


def _listing_rows(spark, root, layout, empty_denylists=False) -> DataFrame:
    t = Tables(spark, root)
    return E.extract_listings(layout_pages(t, layout, empty_denylists), layout)


def extract_section_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per card of every stored section-card page, or the page's defect."""
    return _listing_rows(spark, root, "section_cards").select(
        "snapshot_id", "crawl_id", "pos", "section_id", "section_name", "raw_key", "name",
        "summary", "href", "defect")


def extract_sibling_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per card of every stored sibling-card page, or the page's defect."""
    return _listing_rows(spark, root, "sibling_cards").select(
        "snapshot_id", "crawl_id", "pos", "container_id", "category_name", "label", "href",
        "summary", "defect")


def extract_grouped_lists(spark: SparkSession, root: str) -> DataFrame:
    """One row per list item of every stored grouped-list page, or the page's defect."""
    return _listing_rows(spark, root, "grouped_lists").select(
        "snapshot_id", "crawl_id", "pos", "group_no", "group_name", "name", "href", "label",
        "defect")


def extract_grid_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per card of every stored card-grid page, whatever its HTTP status."""
    return _listing_rows(spark, root, "grid_cards").select(
        "snapshot_id", "crawl_id", "page_no", "pos", "name", "href", "summary", "defect")


def _clean_listings(spark, root, layout) -> DataFrame:
    """Listings without defect, with the source's settings attached."""
    rows = _listing_rows(spark, root, layout).where(F.col("defect").isNull())
    lookups = Tables(spark, root).lookups
    settings = [c for c in C.source_config(lookups).columns if c != "source"]
    return C.with_source_settings(rows.withColumn("source", F.lit(LAYOUT_SOURCE[layout])),
                                  lookups, LAYOUT_SOURCE[layout], *settings)


def exclude_categories(spark: SparkSession, root: str) -> DataFrame:
    """Listings kept by the category denylist (exact ids) and deny-prefixes."""
    t = Tables(spark, root)
    cfg = bounded_broadcast(C.source_config(t.lookups).select(
        "source", "category_denylist", "category_denyprefix"), 10_000)
    sec = E.extract_listings(layout_pages(t, "section_cards", True), "section_cards").select(
        F.lit("stratus").alias("source"), "snapshot_id", "pos",
        F.col("section_id").alias("category_id"), "raw_key", "defect")
    sib = E.extract_listings(layout_pages(t, "sibling_cards", True), "sibling_cards").select(
        F.lit("cirrus").alias("source"), "snapshot_id", "pos",
        F.col("container_id").alias("category_id"), F.col("label").alias("raw_key"), "defect")
    rows = sec.unionByName(sib).where(F.col("defect").isNull()).join(cfg, "source", "left")
    cid = F.col("category_id")
    denied = F.coalesce(F.array_contains("category_denylist", cid), F.lit(False)) | F.coalesce(
        F.exists("category_denyprefix", lambda p: cid.startswith(p)), F.lit(False))
    return rows.where(cid.isNull() | ~denied).select(
        "source", "snapshot_id", "pos", "category_id", "raw_key")


def drop_incomplete_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per page and skip rule, how many category blocks or cards the rule drops."""
    t = Tables(spark, root)
    sec = E.extract_skips(layout_pages(t, "section_cards"), "section_cards")
    sib = E.extract_skips(layout_pages(t, "sibling_cards"), "sibling_cards")
    return sec.unionByName(sib).where(F.col("dropped") > 0)


def exclude_products(spark: SparkSession, root: str) -> DataFrame:
    """Stratus cards removed by the product denylist, with their derived key."""
    t = Tables(spark, root)
    return E.extract_denied_cards(layout_pages(t, "section_cards")).select(
        "snapshot_id", "card_no", "section_id", "raw_key", "key")


# ------------------------------------------------------------- key rules
def keys_from_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Stratus card headlines with the product key derived from each."""
    rows = _clean_listings(spark, root, "section_cards")
    return rows.select("snapshot_id", "pos", F.col("raw_key").alias("value"),
                       X.key_from_headline(F.col("raw_key")).alias("key"))


def keys_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Suite click-tracking labels with the product key derived from each."""
    rows = _clean_listings(spark, root, "grouped_lists")
    return rows.select("snapshot_id", "pos", F.col("label").alias("value"),
                       X.key_from_label(F.col("label"), F.col("label_brand")).alias("key"))


def keys_from_urls(spark: SparkSession, root: str) -> DataFrame:
    """Cirrus absolute product URLs with the product key derived from each."""
    rows = _clean_listings(spark, root, "sibling_cards")
    url = X.absolutize_url(F.col("href"), F.col("url_base"), "sibling_cards")
    return rows.select("snapshot_id", "pos", url.alias("value")).withColumn(
        "key", X.key_from_url(F.col("value")))


def keys_from_hrefs(spark: SparkSession, root: str) -> DataFrame:
    """Ember card links with the product key derived from each."""
    rows = _clean_listings(spark, root, "grid_cards")
    value = F.coalesce(F.col("href"), F.lit(""))
    return rows.select("snapshot_id", "pos", value.alias("value"),
                       X.key_from_href(value, F.col("grid_label")).alias("key"))


def collapse_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Suite group and product names with white space tidied."""
    rows = _clean_listings(spark, root, "grouped_lists")
    fields = F.explode(F.array(
        F.struct(F.lit("group_name").alias("field"), F.col("group_name").alias("value")),
        F.struct(F.lit("name").alias("field"), F.col("name").alias("value"))))
    return rows.select("snapshot_id", "pos", fields.alias("f")).select(
        "snapshot_id", "pos", "f.field", "f.value",
        X.collapse_whitespace(F.col("f.value")).alias("cleaned"))


def _profiled(spark, root, field_of: dict, fn) -> DataFrame:
    parts = []
    for layout, field in field_of.items():
        rows = _clean_listings(spark, root, layout)
        parts.append(rows.select("source", "snapshot_id", "pos",
                                 F.col(field).alias("value"), fn(layout).alias("out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Product names of the card sources, cleaned by each source's rule."""
    fields = {"sibling_cards": "label", "section_cards": "name", "grid_cards": "name"}
    return _profiled(spark, root, fields,
                     lambda layout: X.clean_name(F.col(fields[layout]), layout)
                     ).withColumnRenamed("out", "name")


def clean_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Product summaries of the card sources, cleaned by each source's rule."""
    fields = {"sibling_cards": "summary", "section_cards": "summary", "grid_cards": "summary"}
    return _profiled(spark, root, fields,
                     lambda layout: X.clean_summary(F.col("summary"), layout)
                     ).withColumnRenamed("out", "summary")


def absolutize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Product links of the four page sources made absolute with the site base."""
    fields = {"section_cards": "href", "sibling_cards": "href", "grouped_lists": "href",
              "grid_cards": "href"}
    return _profiled(spark, root, fields,
                     lambda layout: X.absolutize_url(F.col("href"), F.col("url_base"), layout)
                     ).withColumnRenamed("out", "url")


# ----------------------------------------------------------- lookups
def override_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cirrus keys: the URL-derived key, replaced by a hand-set key on a name match."""
    t = Tables(spark, root)
    rows = _clean_listings(spark, root, "sibling_cards")
    overrides = bounded_broadcast(C.keyed_lookup(t.lookups, "name_override").select(
        "source", F.col("lookup_key").alias("name"), F.col("value").alias("override")))
    named = rows.select(
        "source", "snapshot_id", "pos",
        X.clean_name(F.col("label"), "sibling_cards").alias("name"),
        X.key_from_url(X.absolutize_url(F.col("href"), F.col("url_base"), "sibling_cards"))
        .alias("url_key"))
    return named.join(overrides, ["source", "name"], "left").select(
        "snapshot_id", "pos", "name", "url_key",
        F.coalesce("override", "url_key").alias("key"),
        F.col("override").isNotNull().alias("overridden"))


def rename_categories(spark: SparkSession, root: str) -> DataFrame:
    """Suite group names renamed through the alias list, with derived category ids."""
    t = Tables(spark, root)
    rows = _clean_listings(spark, root, "grouped_lists")
    aliases = bounded_broadcast(C.keyed_lookup(t.lookups, "category_alias").select(
        "source", F.col("lookup_key").alias("collapsed"), F.col("value").alias("alias")))
    named = rows.select("source", "snapshot_id", "pos", "tag_prefix",
                        X.collapse_whitespace(F.col("group_name")).alias("collapsed"))
    out = named.join(aliases, ["source", "collapsed"], "left").withColumn(
        "category_name", F.coalesce("alias", "collapsed"))
    return out.select("snapshot_id", "pos", "category_name", F.concat(
        F.col("tag_prefix"), F.lit("/category/"), X.key_from_name(F.col("category_name"))
    ).alias("category_id"))


def enrich_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Suite listings with their summary from the hand-kept list ('' if unlisted)."""
    t = Tables(spark, root)
    rows = _clean_listings(spark, root, "grouped_lists")
    summaries = bounded_broadcast(C.keyed_lookup(t.lookups, "summary").select(
        "source", F.col("lookup_key").alias("key"), F.col("value").alias("known")))
    keyed = rows.select("source", "snapshot_id", "pos",
                        X.key_from_label(F.col("label"), F.col("label_brand")).alias("key"))
    return keyed.join(summaries, ["source", "key"], "left").select(
        "snapshot_id", "pos", "key", F.coalesce("known", F.lit("")).alias("summary"))


# -------------------------------------------------------------- directory
def _feed(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return P.with_nimbus_settings(D.feed_lines(t.directory_items), t.lookups)


def ingest_directory_export(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the bulk directory feed, one per distinct line, written as a table.

    Lines that cannot be parsed are flagged and reported by row_id.
    """
    t = Tables(spark, root)
    typed = stored(_typed_feed(D.feed_lines(t.directory_items)), "directory-items")
    report(typed.where("NOT parsed").select("row_id", "crawl_id"), "unparsable-feed-lines")
    return typed


def _typed_feed(typed: DataFrame) -> DataFrame:
    return typed.select(
        "row_id", "crawl_id", "page_no", "pos", "received_at", "parsed", "item_name",
        "directory_id", "locale", "product_name", "product_summary", "product_url",
        "product_category", "summary_absent",
        F.when(F.col("parsed"), F.transform("tags", lambda x: x["id"])).alias("tag_ids"))


def extract_directory_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every stored directory JSON page."""
    t = Tables(spark, root)
    pages = t.snapshots.where((F.col("layout") == "directory_json") & (F.col("status") == 200)
                              & F.col("body").isNotNull())
    items, unparsable = D.page_items(pages)
    report(unparsable, "unparsable-directory-pages")
    return items.select(
        "snapshot_id", "crawl_id", "page_no", "item_pos", "item_name", "directory_id",
        "locale", "product_name", "product_summary", "product_url", "product_category",
        "summary_absent", "tags")


def keys_from_names(spark: SparkSession, root: str) -> DataFrame:
    """Directory item names with the product key derived from each."""
    rows = _feed(spark, root).where("parsed AND item_name IS NOT NULL")
    return rows.select("row_id", F.col("item_name").alias("value"),
                       X.key_from_name(F.col("item_name")).alias("key"))


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Directory product summaries turned from HTML into one line of text."""
    rows = _feed(spark, root).where("parsed")
    return rows.select("row_id", F.col("product_summary").alias("value"),
                       E.html_to_text(F.col("product_summary")).alias("text"))


def strip_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Directory product URLs without the click-tracking suffix."""
    rows = _feed(spark, root).where("parsed AND product_url IS NOT NULL")
    return rows.select("row_id", F.col("product_url").alias("value"),
                       X.strip_tracking(F.col("product_url"), F.col("tracking_suffix"))
                       .alias("url"))


def _categorized(spark, root) -> DataFrame:
    rows = _feed(spark, root).where("parsed")
    cats, defect = R.directory_categories(F.col("tags"), F.col("product_category"),
                                          F.col("category_namespace"))
    return rows.withColumn("defect", defect).withColumn("categories", cats)


def derive_directory_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each directory item's ordered category list, or its defect."""
    return _categorized(spark, root).select("row_id", "categories", "defect")


def build_service_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each directory item's sorted platform, service and category tags."""
    rows = _categorized(spark, root).where("categories IS NOT NULL AND item_name IS NOT NULL")
    return rows.select("row_id", R.directory_tags(F.col("tag_prefix"), F.col("item_name"),
                                                  F.col("categories")).alias("tags"))


def filter_directory_items(spark: SparkSession, root: str) -> DataFrame:
    """Directory items of the configured directory and locale, not features or variants."""
    rows = R.keep_directory_items(_feed(spark, root).where("parsed"))
    return rows.select("row_id", "crawl_id", "item_name")


def assemble_records(spark: SparkSession, root: str) -> DataFrame:
    """Usable directory items projected onto the six-field service record."""
    rows = R.keep_directory_items(_feed(spark, root).where("parsed"))
    rows = rows.where("item_name IS NOT NULL AND product_name IS NOT NULL "
                      "AND product_url IS NOT NULL AND NOT summary_absent")
    recs = R.directory_records(rows).where("categories IS NOT NULL")
    return recs.select("row_id", *R.RECORD_FIELDS)


def top_directory_items(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl the first n kept items by product category, as the server
    would return them; n is the directory's item limit.

    ``WindowGroupLimit`` keeps only n rows per crawl before the sort, so the
    work per task stays bounded by n.
    """
    t = Tables(spark, root)
    limit = item_limit(t.lookups)
    rows = R.keep_directory_items(_feed(spark, root).where("parsed"))
    w = Window.partitionBy("crawl_id").orderBy(
        F.col("product_category").asc_nulls_last(), "page_no", "pos", "row_id")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        "crawl_id", "rank", "row_id", "product_category")


def item_limit(lookups: DataFrame) -> int:
    """The directory's page size setting, read as one scalar value.

    A literal limit lets the planner cut every crawl's candidates to n rows
    inside each task before the sort.
    """
    row = (C.source_config(lookups).where(F.col("source") == "nimbus")
           .select("item_limit").first())
    if row is None or row[0] is None:
        raise ValueError("the directory item_limit setting is missing")
    return int(row[0])


# ----------------------------------------------------------- catalog files
def read_catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every catalog file version, in array order."""
    recs, unreadable = CF.read_catalog_files(Tables(spark, root).catalog_files)
    report(unreadable, "unreadable-catalog-files")
    return recs.select("file_id", "path", "kind", "idx", "id", "name", "summary", "url",
                       "categories", "tags", "has_tags")


def current_catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every catalog path and whether it can be read."""
    cur = CF.parse_versions(CF.current_versions(Tables(spark, root).catalog_files))
    return cur.select(
        "path", "file_id", "written_at", "state",
        F.when(F.col("state").isin("ok", "empty"), F.size("records")).cast("int")
        .alias("records"), "versions")


def current_records(t: Tables, prefix: str | None = None) -> DataFrame:
    """Record rows of the current version of every path under ``prefix``."""
    files = CF.current_versions(t.catalog_files)
    if prefix:
        files = files.where(F.col("path").startswith(prefix))
    return CF.record_rows(CF.parse_versions(files),
                          keep=("file_id", "path", "kind", "platform"))


def union_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Records of the current published and hand-kept catalogs as one table."""
    recs = current_records(Tables(spark, root), CF.PUBLISHED_PREFIX)
    return recs.select("path", "idx", "file_id", "id", "name", "summary", "url",
                       "categories", "tags")


def sort_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Records of each current catalog file numbered by id, stably."""
    recs = current_records(Tables(spark, root))
    w = Window.partitionBy("path").orderBy(F.col("id").asc_nulls_first(), "idx")
    return recs.select("path", F.row_number().over(w).cast("int").alias("pos"), "file_id",
                       "idx", "id")


def validate_catalog_schema(spark: SparkSession, root: str) -> DataFrame:
    """Schema violations of current catalog records under the base and full profiles."""
    return Q.schema_violations(current_records(Tables(spark, root)))


def _source_files(t: Tables) -> DataFrame:
    """Current records of data/<source>.json for the five sources, with p."""
    recs = current_records(t, CF.PUBLISHED_PREFIX)
    cfg = C.source_config(t.lookups).select(
        F.concat(F.lit(CF.PUBLISHED_PREFIX), "source", F.lit(".json")).alias("path"),
        "source", "tag_prefix")
    return recs.join(bounded_broadcast(cfg, 10_000), "path", "inner")


def validate_service_tags(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog records missing keys, non-empty lists or required tags."""
    return Q.service_tag_violations(_source_files(Tables(spark, root)))


def catalog_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per current catalog file, the share of records with each optional field."""
    files = CF.parse_versions(CF.current_versions(Tables(spark, root).catalog_files)).where(
        F.col("records").isNotNull())

    def nonempty_str(c):
        return F.count_if(F.coalesce(F.length(c) > 0, F.lit(False)))

    def nonempty_arr(c):
        return F.count_if(F.coalesce(F.size(c) > 0, F.lit(False)))

    counts = CF.record_rows(files).groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        nonempty_str(F.col("summary")).alias("with_summary"),
        nonempty_str(F.col("url")).alias("with_url"),
        nonempty_arr(F.col("categories")).alias("with_categories"),
        nonempty_arr(F.col("tags")).alias("with_tags"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    # A file with no records has a row of zeros.
    return files.select("path").join(counts, "path", "left").fillna(0)


def category_tag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current records whose category tags do not match their categories."""
    return Q.category_tag_mismatch(_source_files(Tables(spark, root)))


# --------------------------------------------------------------- catalogs
def _published(t: Tables, job) -> DataFrame:
    """Build a source's catalogs, report failed crawls and publish the newest catalog.

    Failures of sources that must not fail are logged as errors.
    """
    build = job(t)
    records = cut_lineage(build.records)
    failed = build.failures.where("failed")
    report(failed.select("source", "crawl_id", "reason", "policy"), f"{job.__name__}-failures",
           logging.ERROR if job in (P.catalog_from_grouped_lists, P.catalog_from_grid_cards) else logging.WARNING)
    if "quarantine" in build.stages:
        report(build.stages["quarantine"], f"{job.__name__}-quarantine")
    newest = t.crawls.join(records.select("crawl_id").distinct(), "crawl_id").groupBy("source").agg(
        F.max(F.struct("started_at", "crawl_id")).getField("crawl_id").alias("crawl_id"))
    refresh.publish_catalogs(records.join(newest, "crawl_id"), published_path(t.spark, t.root, "catalogs"))
    return records


def _catalog(job):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return _published(Tables(spark, root), job)
    run.__name__ = job.__name__
    run.__doc__ = job.__doc__
    return run


catalog_from_directory = _catalog(P.catalog_from_directory)
catalog_from_directory_export = _catalog(P.catalog_from_directory_export)
catalog_from_section_cards = _catalog(P.catalog_from_section_cards)
catalog_from_sibling_cards = _catalog(P.catalog_from_sibling_cards)
catalog_from_grouped_lists = _catalog(P.catalog_from_grouped_lists)


def catalog_from_grid_cards(spark: SparkSession, root: str) -> DataFrame:
    """Ember catalog of every web crawl (last card per id wins)."""
    return _published(Tables(spark, root), P.catalog_from_grid_cards).drop("origin")


def merge_listings(spark: SparkSession, root: str) -> DataFrame:
    """Merged stratus and cirrus listings of every crawl without failure."""
    t = Tables(spark, root)
    parts = [P.catalog_from_section_cards(t).stages["merged"],
             P.catalog_from_sibling_cards(t).stages["merged"]]
    cols = ["crawl_id", "key", "name", "summary", "url", "categories", "n_listings"]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols))


def merge_listings_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Suite listings merged per crawl and key, each category id once."""
    merged = P.catalog_from_grouped_lists(Tables(spark, root)).stages["merged"]
    return merged.select("crawl_id", "key", "name", "summary", "url", "categories",
                         "n_listings")


def dedup_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """Ember records per crawl and id, the last one seen kept."""
    last = P.catalog_from_grid_cards(Tables(spark, root)).stages["deduped"]
    return last.select("crawl_id", "id", "page_no", "pos", "name", "summary", "url", "copies")


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response checked, written as usable by source or as quarantined by reason."""
    from catalogsmith.sources.snapshots import ingest_snapshots as check

    t = Tables(spark, root)
    checked = check(t.snapshots, t.crawls)
    usable = stored(checked.where("usable"), "usable-pages", "source")
    quarantined = stored(checked.where("NOT usable"), "quarantined-pages", "reason")
    return usable.unionByName(quarantined).select(
        "snapshot_id", "crawl_id", "source", "layout", "page_no", "usable", "reason",
        "body_chars", "late")


# --------------------------------------------------------- reference SQL
# The results of some jobs stated as plain SQL over the stored tables (each
# registered as a view under its table name), written for DuckDB. They share
# no code with the jobs above, and the tests compare the two.

CURRENT_CATALOG_FILES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) AS r,
         count(*) OVER (PARTITION BY path) AS versions
  FROM catalog_files
)
SELECT path, file_id, written_at,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'ARRAY' THEN 'unparsable'
            WHEN json_array_length(body::JSON) = 0 THEN 'empty'
            ELSE 'ok' END AS state,
       CASE WHEN body IS NOT NULL AND coalesce(json_valid(body), false)
                 AND json_type(body::JSON) = 'ARRAY'
            THEN json_array_length(body::JSON)::INTEGER END AS records,
       versions::INTEGER AS versions
FROM ranked WHERE r = 1
"""

INGEST_SNAPSHOTS_SQL = """
WITH eff AS (
  SELECT snapshot_id,
         row_number() OVER (PARTITION BY crawl_id, page_no
                            ORDER BY fetched_at DESC, snapshot_id DESC) = 1 AS effective
  FROM snapshots WHERE crawl_id IS NOT NULL
), checked AS (
  SELECT s.*, c.source AS crawl_source, coalesce(e.effective, false) AS effective
  FROM snapshots s
  LEFT JOIN crawls c ON s.crawl_id = c.crawl_id
  LEFT JOIN eff e ON s.snapshot_id = e.snapshot_id
), reasons AS (
  SELECT *, CASE WHEN crawl_id IS NULL OR crawl_source IS NULL THEN 'no_crawl'
                 WHEN crawl_source <> source THEN 'source_mismatch'
                 WHEN NOT effective THEN 'superseded'
                 WHEN layout <> 'grid_cards' AND status <> 200 THEN 'http_status'
                 WHEN body IS NULL THEN 'no_body' END AS reason
  FROM checked
)
SELECT snapshot_id, crawl_id, source, layout, page_no, reason IS NULL AS usable, reason,
       length(body)::INTEGER AS body_chars, stored_at > fetched_at + INTERVAL 1 HOUR AS late
FROM reasons
"""

FILTER_DIRECTORY_ITEMS_SQL = """
WITH lines AS (
  SELECT row_id, any_value(crawl_id) AS crawl_id, any_value(item_json) AS item_json
  FROM directory_items GROUP BY row_id
), parsed AS (
  SELECT row_id, crawl_id, item_json::JSON AS j FROM lines WHERE json_valid(item_json)
), cfg AS (
  SELECT (SELECT value FROM lookups WHERE source = 'nimbus' AND kind = 'directory_id'
          ORDER BY lookup_id LIMIT 1) AS directory_id,
         (SELECT value FROM lookups WHERE source = 'nimbus' AND kind = 'locale'
          ORDER BY lookup_id LIMIT 1) AS locale
), kept AS (
  SELECT p.row_id, p.crawl_id, p.j FROM parsed p, cfg
  WHERE json_extract_string(p.j, '$.item.directoryId') = cfg.directory_id
    AND json_extract_string(p.j, '$.item.locale') = cfg.locale
    AND NOT EXISTS (
      SELECT 1 FROM lookups l
      WHERE l.source = 'nimbus' AND l.kind = 'excluded_tag' AND l.value IS NOT NULL
        AND list_contains(coalesce(json_extract_string(p.j, '$.tags[*].id'), []), l.value))
)
SELECT row_id, crawl_id, json_extract_string(j, '$.item.name') AS item_name FROM kept
"""

TOP_DIRECTORY_ITEMS_SQL = """
WITH lines AS (
  SELECT row_id, any_value(crawl_id) AS crawl_id, any_value(page_no) AS page_no,
         any_value(pos) AS pos, any_value(item_json) AS item_json
  FROM directory_items GROUP BY row_id
), parsed AS (
  SELECT *, item_json::JSON AS j FROM lines WHERE json_valid(item_json)
), cfg AS (
  SELECT (SELECT value FROM lookups WHERE source = 'nimbus' AND kind = 'directory_id'
          ORDER BY lookup_id LIMIT 1) AS directory_id,
         (SELECT value FROM lookups WHERE source = 'nimbus' AND kind = 'locale'
          ORDER BY lookup_id LIMIT 1) AS locale,
         (SELECT value::INTEGER FROM lookups WHERE source = 'nimbus' AND kind = 'item_limit'
          ORDER BY lookup_id LIMIT 1) AS n
), kept AS (
  SELECT p.*, json_extract_string(p.j, '$.item.additionalFields.productCategory') AS product_category
  FROM parsed p, cfg
  WHERE json_extract_string(p.j, '$.item.directoryId') = cfg.directory_id
    AND json_extract_string(p.j, '$.item.locale') = cfg.locale
    AND NOT EXISTS (
      SELECT 1 FROM lookups l
      WHERE l.source = 'nimbus' AND l.kind = 'excluded_tag' AND l.value IS NOT NULL
        AND list_contains(coalesce(json_extract_string(p.j, '$.tags[*].id'), []), l.value))
), ranked AS (
  SELECT crawl_id, row_id, product_category,
         row_number() OVER (PARTITION BY crawl_id ORDER BY product_category ASC NULLS LAST,
                                                         page_no, pos, row_id) AS rank
  FROM kept
)
SELECT crawl_id, rank::INTEGER AS rank, row_id, product_category
FROM ranked, cfg WHERE rank <= cfg.n
"""

STRIP_TRACKING_SQL = """
WITH lines AS (
  SELECT row_id, any_value(item_json) AS item_json FROM directory_items GROUP BY row_id
), urls AS (
  SELECT row_id, json_extract_string(item_json::JSON, '$.item.additionalFields.productUrl') AS value
  FROM lines WHERE json_valid(item_json)
)
SELECT row_id, value,
       replace(value, (SELECT value FROM lookups WHERE source = 'nimbus'
                       AND kind = 'tracking_suffix' ORDER BY lookup_id LIMIT 1), '') AS url
FROM urls WHERE value IS NOT NULL
"""

SORT_CATALOG_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) AS r
    FROM catalog_files)
  WHERE r = 1
), arrays AS (
  SELECT path, file_id, body::JSON AS j FROM current
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), records AS (
  SELECT path, file_id, unnest(json_extract(j, '$[*]')) AS rec,
         unnest(range(json_array_length(j)::BIGINT)) AS idx
  FROM arrays
)
SELECT path,
       (row_number() OVER (PARTITION BY path ORDER BY json_extract_string(rec, '$.id')
                           ASC NULLS FIRST, idx))::INTEGER AS pos,
       file_id, idx::INTEGER AS idx, json_extract_string(rec, '$.id') AS id
FROM records
"""

CATALOG_COMPLETENESS_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) AS r
    FROM catalog_files)
  WHERE r = 1
), arrays AS (
  SELECT path, body::JSON AS j FROM current
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), records AS (
  SELECT path, rec FROM arrays LEFT JOIN (
    SELECT path, unnest(json_extract(j, '$[*]')) AS rec FROM arrays) USING (path)
)
SELECT path,
       count(rec) AS records,
       count(*) FILTER (WHERE json_type(rec, '$.summary') = 'VARCHAR'
                        AND json_extract_string(rec, '$.summary') <> '') AS with_summary,
       count(*) FILTER (WHERE json_type(rec, '$.url') = 'VARCHAR'
                        AND json_extract_string(rec, '$.url') <> '') AS with_url,
       count(*) FILTER (WHERE json_type(rec, '$.categories') = 'ARRAY'
                        AND json_array_length(rec, '$.categories') > 0) AS with_categories,
       count(*) FILTER (WHERE json_type(rec, '$.tags') = 'ARRAY'
                        AND json_array_length(rec, '$.tags') > 0) AS with_tags,
       count(DISTINCT json_extract_string(rec, '$.id')) AS distinct_ids
FROM records GROUP BY path
"""
