"""The catalog job of every source: stored crawl → numbered service catalog.

One job handles every crawl of its source at once; merging, curated rows,
failure handling and numbering are all scoped to the crawl. Each job returns
a ``CatalogBuild`` holding the catalog rows, the failed crawls with their
reasons, and the intermediate listings that reports reuse.

Failure is all-or-nothing per crawl: a failed crawl yields no rows, curated
ones included, while other crawls go on. Reasons, first that holds:
'no_pages', 'missing_page', 'http_status', 'no_body', 'unparsable',
'defect', 'curated'.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsmith.functions import text as X
from catalogsmith.operators import extract as E
from catalogsmith.operators import records as R
from catalogsmith.session import bounded_broadcast, cut_lineage, ship_package
from catalogsmith.sources import catalog_files as CF
from catalogsmith.sources import config as C
from catalogsmith.sources import directory as D
from catalogsmith.sources.snapshots import effective_pages, pages_with_settings
from catalogsmith.sources.tables import Tables

CATALOG_COLUMNS = ["crawl_id", "pos", "id", "name", "summary", "url", "categories", "tags",
                   "origin"]
REASONS = ["no_pages", "missing_page", "http_status", "no_body", "unparsable", "defect",
           "curated"]
GRID_PAGES = 3
LAYOUTS = {"nimbus": "directory_json", "stratus": "section_cards", "cirrus": "sibling_cards", "suite": "grouped_lists",
           "ember": "grid_cards"}


@dataclass
class CatalogBuild:
    """``rows`` hold the records of every good crawl, not numbered yet."""

    rows: DataFrame
    failures: DataFrame
    stages: dict

    @cached_property
    def records(self) -> DataFrame:
        """The numbered catalogs. Numbering runs the build, so it waits until someone asks."""
        numbered = R.number_catalog(self.rows)
        return numbered.select(*[c for c in CATALOG_COLUMNS if c in numbered.columns])


def _crawls_of(t: Tables, source: str, channels=("web", "api")) -> DataFrame:
    return t.crawls.where((F.col("source") == source) & F.col("channel").isin(list(channels)))


def _settings(lookups: DataFrame, *cols: str) -> DataFrame:
    cfg = C.source_config(lookups).select("source", *cols)
    return bounded_broadcast(cfg, 10_000)


def _pages(t: Tables, crawls: DataFrame, layout: str) -> DataFrame:
    """Effective pages of the given crawls (same source, the source's layout)."""
    keys = crawls.select("crawl_id", "source")
    snaps = t.snapshots.where(F.col("layout") == layout).join(keys, ["crawl_id", "source"],
                                                              "left_semi")
    return effective_pages(snaps)


def _page_state(t: Tables, crawls: DataFrame) -> DataFrame:
    """Per crawl: page count, missing grid pages, error status, null bodies.

    Computed on slim columns only (no bodies), for crawls of any sources at once.
    """
    layout = F.element_at(F.create_map(*[F.lit(x) for kv in LAYOUTS.items() for x in kv]), F.col("source"))
    slim = t.snapshots.select("snapshot_id", "crawl_id", "source", "layout", "page_no",
                              "status", "fetched_at", F.col("body").isNull().alias("no_body"))
    keys = crawls.select("crawl_id", "source")
    own = F.col("layout") == layout
    attempts = slim.join(keys, ["crawl_id", "source"], "left_semi").groupBy("crawl_id", F.when(own, F.col("page_no")).alias("page_no"), own.alias("own")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("fetched_at", "snapshot_id", "status", "no_body")).alias("last"))
    page = F.coalesce("own", F.lit(False))
    per = attempts.groupBy("crawl_id").agg(
        F.sum("attempts").alias("snapshots"),
        F.count_if(page).alias("eff_pages"),
        F.max(F.when(page, F.col("last.status") >= 400)).alias("any_error"),
        F.max(F.when(page, F.col("last.no_body"))).alias("any_no_body"),
        F.count_if(page & F.col("page_no").between(1, GRID_PAGES)).alias("grid_pages"),
    )
    return keys.join(per, "crawl_id", "left").withColumn("grid", F.coalesce(layout == "grid_cards", F.lit(False)))


def early_failures(t: Tables) -> DataFrame:
    """(crawl_id, reason) of the web and api crawls that fail before any page is parsed."""
    crawls = t.crawls.where(F.col("channel").isin("web", "api") & F.col("source").isin(list(LAYOUTS)))
    return failure_reasons(_page_state(t, crawls), None, None, None).where("failed").select("crawl_id", "reason")


def failure_reasons(state: DataFrame, unparsable: DataFrame | None, defects: DataFrame | None,
                    curated: DataFrame | None) -> DataFrame:
    """One row per crawl: reason (first that holds) or null, failed, policy."""
    flags = state
    for name, df in (("is_unparsable", unparsable), ("is_defect", defects),
                     ("is_curated", curated)):
        if df is None:
            flags = flags.withColumn(name, F.lit(False))
        else:
            flags = flags.join(df.select("crawl_id").distinct()
                               .withColumn(name, F.lit(True)), "crawl_id", "left")
    grid = F.col("grid")
    reason = (
        F.when(F.coalesce("snapshots", F.lit(0)) == 0, "no_pages")
        .when(grid & (F.coalesce("grid_pages", F.lit(0)) < GRID_PAGES), "missing_page")
        .when(~grid & F.coalesce("any_error", F.lit(False)), "http_status")
        .when(F.coalesce("eff_pages", F.lit(0)) == 0, "no_pages")
        .when(F.coalesce("any_no_body", F.lit(False)), "no_body")
        .when(F.coalesce("is_unparsable", F.lit(False)), "unparsable")
        .when(F.coalesce("is_defect", F.lit(False)), "defect")
        .when(F.coalesce("is_curated", F.lit(False)), "curated")
    )
    policy = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in C.FAILURE_POLICY.items() for x in kv]),
                     F.col("source")), F.lit("empty"))
    return flags.select("crawl_id", "source", reason.isNotNull().alias("failed"),
                        reason.alias("reason"), policy.alias("policy"))


def _withhold(records: DataFrame, failures: DataFrame) -> DataFrame:
    failed = failures.where("failed").select("crawl_id")
    return records.join(failed, "crawl_id", "left_anti")


def _curated(t: Tables, crawls: DataFrame):
    return CF.curated_for_crawls(crawls, t.catalog_files)


def _finish(extracted: DataFrame, curated: DataFrame, failures: DataFrame, fields) -> DataFrame:
    """Append curated rows and withhold failed crawls."""
    return _withhold(R.append_curated(extracted, curated, fields), failures)


def _parseable(pages: DataFrame, any_status: bool) -> DataFrame:
    ok = F.col("body").isNotNull()
    if not any_status:
        ok = ok & (F.col("status") < 400)
    return pages.where(ok)


# -------------------------------------------------------------- directory
def with_nimbus_settings(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Attach the directory source's settings to every item row, as literals."""
    return C.with_source_settings(
        items.withColumn("source", F.lit("nimbus")), lookups, "nimbus", "excluded_tags",
        "tag_prefix", "category_namespace", "tracking_suffix", "item_limit",
        _cfg_directory_id="directory_id", _cfg_locale="locale")


def item_incomplete():
    """An item lacks a key its record needs (a null summary is allowed)."""
    return (~F.col("has_name") | ~F.col("has_product_name") | F.col("summary_absent")
            | ~F.col("has_product_url") | F.col("product_url").isNull()
            | F.col("category_defect"))


def directory_item_records(items: DataFrame, lookups: DataFrame, seq,
                           keep_first: bool = True) -> DataFrame:
    """Directory items as records, with ``incomplete`` flagging defects.

    With ``keep_first`` only items kept by the directory filter are turned
    into records (the API applies the filter before delivering items);
    otherwise every item is, and ``kept`` says whether the filter keeps it.
    """
    items = with_nimbus_settings(items, lookups)
    if keep_first:
        items = R.keep_directory_items(items).withColumn("kept", F.lit(True))
    else:
        items = items.withColumn("kept", R.directory_item_kept())
    recs = R.directory_records(items.withColumn("seq", seq))
    return recs.withColumn("incomplete", item_incomplete())


def catalog_from_directory(t: Tables, fields=R.RECORD_FIELDS) -> CatalogBuild:
    """Nimbus catalog of every api crawl from its stored directory pages."""
    crawls = _crawls_of(t, "nimbus", ("api",))
    pages = _pages(t, crawls, "directory_json")
    items, bad_pages = D.page_items(_parseable(pages, False))
    recs = directory_item_records(items, t.lookups, F.struct("page_no", "item_pos"))
    recs = cut_lineage(recs.select("crawl_id", "seq", *fields, "incomplete"))
    state = _page_state(t, crawls)
    curated, curated_failed = _curated(t, crawls)
    failures = cut_lineage(failure_reasons(state, bad_pages, recs.where("incomplete"), curated_failed))
    extracted = recs.where(~F.col("incomplete"))
    return CatalogBuild(_finish(extracted, curated, failures, fields), failures, {"items": items, "records": recs})


def export_failures(t: Tables) -> DataFrame:
    """Failure decision of every bulk-export crawl: only a failed curated file withholds one."""
    crawls = _crawls_of(t, "nimbus", ("export",))
    failed = _curated(t, crawls)[1].withColumn("is_curated", F.lit(True))
    return crawls.select("crawl_id", "source").join(failed, "crawl_id", "left").select(
        "crawl_id", "source", F.coalesce("is_curated", F.lit(False)).alias("failed"),
        F.when(F.col("is_curated"), "curated").alias("reason"), F.lit("empty").alias("policy"))


def catalog_from_directory_export(t: Tables, fields=R.RECORD_FIELDS) -> CatalogBuild:
    """Nimbus catalog of every bulk-export crawl from the line feed.

    Broken or incomplete lines are quarantined (row_id and reason) and the
    crawl goes on; only a failed curated file withholds a crawl. Each line is
    parsed once: its record is stored for the catalog and the quarantine.
    """
    crawls = _crawls_of(t, "nimbus", ("export",))
    lines = t.directory_items.join(crawls.select("crawl_id"), "crawl_id", "left_semi")
    recs = directory_item_records(D.feed_lines(lines), t.lookups, F.struct("page_no", "pos", "row_id"), keep_first=False)
    reason = F.when(~F.col("parsed"), "unparsable").when(F.col("incomplete"), "incomplete")
    # Lines that the directory filter leaves out matter only if they are broken.
    recs = cut_lineage(recs.withColumn("reason", reason).where("kept OR reason IS NOT NULL").select(
        "row_id", "crawl_id", "seq", *fields, "reason"))
    failures = export_failures(t)
    rows = _finish(recs.where("reason IS NULL"), _curated(t, crawls)[0], failures, fields)
    return CatalogBuild(rows, failures, {"quarantine": recs.where("reason IS NOT NULL").select("row_id", "crawl_id", "reason")})


# ------------------------------------------------------------ html pages
def _listings(t: Tables, crawls: DataFrame, layout: str, any_status: bool):
    """(listing rows with settings, defect crawl ids) of the crawls' effective pages.

    The parsed pages are written to the checkpoint folder once: both the
    listings and the defects read them.
    """
    pages = _parseable(_pages(t, crawls, layout), any_status)
    parsed = cut_lineage(E.extract_listings(pages_with_settings(pages, t.lookups), layout))
    defects = parsed.where(F.col("defect").isNotNull()).select("crawl_id", "snapshot_id",
                                                               "defect")
    rows = parsed.where(F.col("defect").isNull()).withColumn(
        "seq", F.struct("page_no", "pos"))
    src = crawls.select("crawl_id", "source")
    return rows.join(src, "crawl_id", "inner"), defects


def _service_tags(prefix, key, categories):
    return F.concat(
        F.array(F.concat(prefix, F.lit("/platform")), F.concat(prefix, F.lit("/service/"), key)),
        F.transform(categories, lambda c: c["id"]))


def _merged_records(merged: DataFrame) -> DataFrame:
    p = F.col("tag_prefix")
    return merged.select(
        "crawl_id", "seq", F.concat(p, F.lit("/"), F.col("key")).alias("id"), "name",
        "summary", "url", "categories",
        _service_tags(p, F.col("key"), F.col("categories")).alias("tags"), "n_listings")


def section_listings(t: Tables, crawls: DataFrame):
    """Cleaned, keyed stratus listings (before merging) and defects."""
    rows, defects = _listings(t, crawls, "section_cards", False)
    cfg = _settings(t.lookups, "tag_prefix", "url_base")
    p = F.col("tag_prefix")
    keyed = rows.join(cfg, "source", "left").select(
        "crawl_id", "snapshot_id", "page_no", "pos", "seq", "source", "tag_prefix",
        X.key_from_headline(F.col("raw_key")).alias("key"),
        X.clean_name(F.col("name"), "section_cards").alias("name"),
        X.clean_summary(F.col("summary"), "section_cards").alias("summary"),
        X.absolutize_url(F.col("href"), F.col("url_base"), "section_cards").alias("url"),
        F.struct(F.concat(p, F.lit("/category/"), F.coalesce("section_id", F.lit("None")))
                 .alias("id"), F.col("section_name").alias("name")).alias("category"),
    )
    return keyed, defects


def sibling_listings(t: Tables, crawls: DataFrame):
    """Cleaned, keyed cirrus listings with name overrides applied, and defects."""
    rows, defects = _listings(t, crawls, "sibling_cards", False)
    cfg = _settings(t.lookups, "tag_prefix", "url_base")
    overrides = bounded_broadcast(C.keyed_lookup(t.lookups, "name_override").select(
        "source", F.col("lookup_key").alias("name"), F.col("value").alias("override")))
    p = F.col("tag_prefix")
    cleaned = rows.join(cfg, "source", "left").select(
        "crawl_id", "snapshot_id", "page_no", "pos", "seq", "source", "tag_prefix",
        X.clean_name(F.col("label"), "sibling_cards").alias("name"),
        X.absolutize_url(F.col("href"), F.col("url_base"), "sibling_cards").alias("url"),
        X.clean_summary(F.col("summary"), "sibling_cards").alias("summary"),
        F.struct(F.concat(p, F.lit("/category/"), F.col("container_id")).alias("id"),
                 F.col("category_name").alias("name")).alias("category"),
    ).withColumn("url_key", X.key_from_url(F.col("url")))
    keyed = cleaned.join(overrides, ["source", "name"], "left").withColumn(
        "overridden", F.col("override").isNotNull()).withColumn(
        "key", F.coalesce("override", "url_key")).drop("override")
    return keyed, defects


def group_listings(t: Tables, crawls: DataFrame):
    """Cleaned, keyed suite listings with aliases and summaries, and defects."""
    rows, defects = _listings(t, crawls, "grouped_lists", False)
    cfg = _settings(t.lookups, "tag_prefix", "url_base", "label_brand")
    aliases = bounded_broadcast(C.keyed_lookup(t.lookups, "category_alias").select(
        "source", F.col("lookup_key").alias("group_clean"), F.col("value").alias("alias")))
    summaries = bounded_broadcast(C.keyed_lookup(t.lookups, "summary").select(
        "source", F.col("lookup_key").alias("key"), F.col("value").alias("known_summary")))
    cleaned = rows.join(cfg, "source", "left").select(
        "crawl_id", "snapshot_id", "page_no", "pos", "seq", "source", "tag_prefix",
        X.collapse_whitespace(F.col("group_name")).alias("group_clean"),
        X.collapse_whitespace(F.col("name")).alias("name"),
        X.key_from_label(F.col("label"), F.col("label_brand")).alias("key"),
        X.absolutize_url(F.col("href"), F.col("url_base"), "grouped_lists").alias("url"),
    )
    p = F.col("tag_prefix")
    named = cleaned.join(aliases, ["source", "group_clean"], "left").withColumn(
        "category_name", F.coalesce("alias", "group_clean"))
    keyed = named.join(summaries, ["source", "key"], "left").select(
        "crawl_id", "snapshot_id", "page_no", "pos", "seq", "source", "tag_prefix", "key",
        "name", "url", F.coalesce("known_summary", F.lit("")).alias("summary"),
        "category_name",
        F.struct(F.concat(p, F.lit("/category/"), X.key_from_name(F.col("category_name")))
                 .alias("id"), F.col("category_name").alias("name")).alias("category"),
    )
    return keyed, defects


def grid_listings(t: Tables, crawls: DataFrame):
    """Ember records before deduplication, and defects."""
    rows, defects = _listings(t, crawls, "grid_cards", True)
    cfg = _settings(t.lookups, "tag_prefix", "url_base", "grid_label", "grid_category_id",
                    "grid_category_name")
    p = F.col("tag_prefix")
    key = X.key_from_href(F.col("href"), F.col("grid_label"))
    service = F.concat(F.col("grid_label"), F.lit("-"), key)
    recs = rows.join(cfg, "source", "left").select(
        "crawl_id", "snapshot_id", "page_no", "pos", "seq", "source",
        F.concat(p, F.lit("/"), service).alias("id"),
        X.clean_name(F.col("name"), "grid_cards").alias("name"),
        X.strip_ws(F.col("summary")).alias("summary"),
        X.absolutize_url(F.col("href"), F.col("url_base"), "grid_cards").alias("url"),
        F.array(F.struct(F.col("grid_category_id").alias("id"),
                         F.col("grid_category_name").alias("name"))).alias("categories"),
        F.array(F.concat(p, F.lit("/platform")),
                F.concat(p, F.lit("/category/"), F.col("grid_category_id")),
                F.concat(p, F.lit("/service/"), service)).alias("tags"),
    )
    return recs, defects


def _merged_job(t: Tables, source: str, layout: str, listing_fn, distinct: bool, fields):
    crawls = _crawls_of(t, source)
    keyed, defects = listing_fn(t, crawls)
    state = _page_state(t, crawls)
    curated, curated_failed = _curated(t, crawls)
    failures = cut_lineage(failure_reasons(state, None, defects, curated_failed))
    good = _withhold(keyed, failures)
    merged = C.with_source_settings(
        R.merge_listings(good, distinct_categories=distinct).withColumn("source", F.lit(source)),
        t.lookups, source, "tag_prefix")
    extracted = _merged_records(merged)
    stages = {"listings": keyed, "defects": defects, "merged": merged}
    return CatalogBuild(_finish(extracted, curated, failures, fields), failures, stages)


def catalog_from_section_cards(t: Tables, fields=R.RECORD_FIELDS) -> CatalogBuild:
    """Stratus catalog of every web crawl: merged section cards, curated rows, numbered by id."""
    return _merged_job(t, "stratus", "section_cards", section_listings, distinct=False, fields=fields)


def catalog_from_sibling_cards(t: Tables, fields=R.RECORD_FIELDS) -> CatalogBuild:
    """Cirrus catalog of every web crawl: URL keys with overrides, merged, curated rows, numbered."""
    return _merged_job(t, "cirrus", "sibling_cards", sibling_listings, distinct=False, fields=fields)


def catalog_from_grouped_lists(t: Tables, fields=R.RECORD_FIELDS) -> CatalogBuild:
    """Suite catalog of every web crawl: aliases, known summaries, distinct categories, curated rows."""
    return _merged_job(t, "suite", "grouped_lists", group_listings, distinct=True, fields=fields)


def catalog_from_grid_cards(t: Tables, fields=R.RECORD_FIELDS) -> CatalogBuild:
    """Ember catalog: three pages, last card per id wins, no curated rows."""
    crawls = _crawls_of(t, "ember")
    recs, defects = grid_listings(t, crawls)
    state = _page_state(t, crawls)
    failures = cut_lineage(failure_reasons(state, None, defects, None))
    good = _withhold(recs, failures)
    last = R.dedup_last_wins(good.select("crawl_id", "id", "seq", "page_no", "pos", "name",
                                         "summary", "url", "categories", "tags"))
    rows = last.select("crawl_id", *fields, F.lit(None).cast("string").alias("origin"), "seq",
                       F.lit(0).alias("idx"))
    return CatalogBuild(rows, failures, {"listings": recs, "defects": defects,
                                            "deduped": last})


JOBS = {
    ("nimbus", "api"): catalog_from_directory,
    ("nimbus", "export"): catalog_from_directory_export,
    ("stratus", "web"): catalog_from_section_cards,
    ("cirrus", "web"): catalog_from_sibling_cards,
    ("suite", "web"): catalog_from_grouped_lists,
    ("ember", "web"): catalog_from_grid_cards,
}


def all_catalogs(t: Tables, jobs=tuple(JOBS), fields=R.RECORD_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(records, failures) of every crawl of every source and channel, or of the named ones.

    records carry source and channel besides the catalog columns. Both are stored. Of the
    record fields they hold ``fields``, which include id: stored rows hold what they were
    given, so who reads few fields of large feeds names them.
    """

    def build(job):
        source, channel = job
        built = JOBS[job](t, fields)
        records = built.records.withColumn("source", F.lit(source)).withColumn("channel", F.lit(channel))
        return cut_lineage(records), cut_lineage(built.failures.withColumn("channel", F.lit(channel)))

    # The jobs share no rows. Much of their time is planning, so they run side by side.
    ship_package(t.spark)
    C.source_config(t.lookups)
    with ThreadPoolExecutor(len(jobs)) as pool:
        records, failures = zip(*pool.map(build, jobs))
    return reduce(DataFrame.unionByName, records), reduce(DataFrame.unionByName, failures)
