"""Reports over crawls, feeds and catalogs.

They answer operational questions about the catalog build: why a crawl
failed, how healthy each crawl and export was, which hand-kept lookup entries
still apply, how catalogs change between crawls, and where ids repeat,
drift or collide across sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogsmith.functions import text as X
from catalogsmith.operators import extract as E
from catalogsmith.operators import records as R
from catalogsmith.operators.graph import connected_components
from catalogsmith.plans import catalogs as P
from catalogsmith.plans import jobs as J
from catalogsmith.plans.refresh import earlier_publication, refresh_catalogs
from catalogsmith.session import cut_lineage
from catalogsmith.sources import config as C
from catalogsmith.sources import directory as D
from catalogsmith.sources.snapshots import effective_pages, late_after
from catalogsmith.sources.tables import Tables

WEB_JOBS = [k for k in P.JOBS if k[1] in ("web", "api")]


def crawl_failures(t: Tables) -> DataFrame:
    """Failure decision of every web and api crawl."""
    parts = [P.JOBS[k](t).failures for k in WEB_JOBS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def isolate_failed_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Per web and api crawl: whether it fails as a whole, why, and the policy."""
    return crawl_failures(Tables(spark, root)).select("crawl_id", "source", "failed",
                                                      "reason", "policy")


def catalog_rows(t: Tables, fields=R.RECORD_FIELDS) -> DataFrame:
    """Every crawl's catalog rows with ``fields``, which are stored, with source and started_at."""
    records, _ = P.all_catalogs(t, fields=fields)
    starts = t.crawls.select("crawl_id", "started_at")
    return records.join(starts, "crawl_id", "inner")


def crawl_health_report(spark: SparkSession, root: str) -> DataFrame:
    """One health line per crawl: pages, retries, errors, late uploads, size, duration."""
    t = Tables(spark, root)
    s = t.snapshots.select(
        "crawl_id", "page_no", "status", F.length("body").alias("chars"),
        late_after(F.col("stored_at"), F.col("fetched_at")).alias("is_late"))
    snaps = s.where(F.col("crawl_id").isNotNull()).groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("int").alias("snapshots"),
        F.count_distinct("page_no").cast("int").alias("pages"),
        F.count_if(F.col("status") >= 400).cast("int").alias("error_responses"),
        F.count_if("is_late").cast("int").alias("late"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("body_chars"))
    lines = t.directory_items.groupBy("crawl_id").agg(
        F.count_distinct("row_id").alias("lines"))
    web = crawl_failures(t).select("crawl_id", F.col("reason").alias("web_reason"))
    export = P.export_failures(t).select(
        "crawl_id", F.col("reason").alias("export_reason"))
    c = t.crawls
    out = (c.join(snaps, "crawl_id", "left").join(lines, "crawl_id", "left")
           .join(web, "crawl_id", "left").join(export, "crawl_id", "left"))
    zero = F.lit(0)
    return out.select(
        "crawl_id", "source",
        F.coalesce("snapshots", zero).cast("int").alias("snapshots"),
        F.coalesce("pages", zero).cast("int").alias("pages"),
        (F.coalesce("snapshots", zero) - F.coalesce("pages", zero)).cast("int").alias("retries"),
        F.coalesce("error_responses", zero).cast("int").alias("error_responses"),
        F.coalesce("late", zero).cast("int").alias("late"),
        F.coalesce("body_chars", F.lit(0).cast("long")).alias("body_chars"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("double")
        .__truediv__(1e6).alias("duration_s"),
        F.when(F.col("channel") == "export", F.col("export_reason"))
        .otherwise(F.col("web_reason")).alias("reason"),
        F.col("status").alias("claimed"),
    )


def directory_export_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per export crawl: redelivered, broken, filtered, incomplete and late lines."""
    t = Tables(spark, root)
    lines = t.directory_items.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("row_id").alias("distinct"))
    typed = D.feed_lines(t.directory_items)
    crawls = t.crawls.select("crawl_id", "started_at", "finished_at")
    recs = P.directory_item_records(typed.where("parsed"), t.lookups,
                                    F.struct("page_no", "pos", "row_id"), keep_first=False)
    flags = recs.groupBy("crawl_id").agg(
        F.count_if(~F.col("kept")).alias("filtered"),
        F.count_if("incomplete").alias("incomplete"))
    end = F.coalesce(F.col("finished_at"), F.col("started_at") + F.make_dt_interval(days=F.lit(1)))
    cut = end + F.make_dt_interval(hours=F.lit(1))
    per = typed.join(crawls, "crawl_id", "left").groupBy("crawl_id").agg(
        F.count_if(~F.col("parsed")).alias("unparsable"),
        F.count_if(F.coalesce(F.col("received_at") > cut, F.lit(False))).alias("late"))
    out = lines.join(per, "crawl_id", "left").join(flags, "crawl_id", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "crawl_id", "lines", "distinct", (F.col("lines") - F.col("distinct")).alias("redelivered"),
        F.coalesce("unparsable", z).alias("unparsable"), F.coalesce("filtered", z).alias("filtered"),
        F.coalesce("incomplete", z).alias("incomplete"), F.coalesce("late", z).alias("late"))


# -------------------------------------------------------------- catalogs
def catalog_changes_between_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Services added, removed or changed between consecutive successful crawls."""
    t = Tables(spark, root)
    rows = catalog_rows(t)
    first = rows.groupBy("source", "crawl_id", "id").agg(
        F.min_by(F.struct("name", "summary", "url", "categories", "tags"), "pos").alias("r"))
    order = rows.select("source", "crawl_id", "started_at").distinct()
    w = Window.partitionBy("source").orderBy("started_at", "crawl_id")
    pairs = order.withColumn("prev_crawl_id", F.lag("crawl_id").over(w)).where(
        F.col("prev_crawl_id").isNotNull()).select("source", "crawl_id", "prev_crawl_id")
    newer = first.join(pairs, ["source", "crawl_id"], "inner")
    older = first.join(pairs.withColumnRenamed("crawl_id", "next_id")
                       .withColumnRenamed("prev_crawl_id", "crawl_id"),
                       ["source", "crawl_id"], "inner").select(
        "source", F.col("next_id").alias("crawl_id"),
        F.col("crawl_id").alias("prev_crawl_id"), "id", F.col("r").alias("old"))
    both = newer.join(older, ["source", "crawl_id", "prev_crawl_id", "id"], "full_outer")
    same = F.lit(True)
    for f in ("name", "summary", "url", "categories", "tags"):
        same = same & F.col("r")[f].eqNullSafe(F.col("old")[f])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("r").isNull(), "removed")
              .when(~same, "changed"))
    return both.select("source", "crawl_id", "prev_crawl_id", "id", change.alias("change")
                       ).where(F.col("change").isNotNull())


def service_presence_history(spark: SparkSession, root: str) -> DataFrame:
    """Per source and id: first and last crawl listing it and how many did."""
    t = Tables(spark, root)
    rows = catalog_rows(t, ["id"]).select("source", "crawl_id", "started_at", "id").where(
        F.col("id").isNotNull()).distinct()
    crawls = rows.select("source", "crawl_id", "started_at").distinct()
    totals = crawls.groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("crawls_total"))
    w = Window.partitionBy("source").orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
    latest = crawls.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "source", F.col("crawl_id").alias("latest_id"))
    per = rows.join(latest, "source", "inner").groupBy("source", "id").agg(
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
        F.count_distinct("crawl_id").cast("int").alias("crawls_present"),
        F.max(F.col("crawl_id") == F.col("latest_id")).alias("still_listed"))
    return per.join(totals, "source", "inner").select(
        "source", "id", "first_seen", "last_seen", "crawls_present", "crawls_total",
        "still_listed")


def duplicate_ids_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once in a crawl's catalog, with their origins."""
    rows = catalog_rows(Tables(spark, root), ["id"])
    return rows.groupBy("crawl_id", "id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.array_sort(F.collect_set("origin")).alias("origins"),
    ).where(F.col("copies") > 1)


def category_membership(spark: SparkSession, root: str) -> DataFrame:
    """Published services per source and category, with the category's names."""
    pub = refresh_catalogs(Tables(spark, root))[0]
    cats = pub.select("source", "id", F.explode("categories").alias("c")).where(
        F.col("c.id").isNotNull())
    return cats.groupBy("source", F.col("c.id").alias("category_id")).agg(
        F.count_distinct("id").alias("services"), F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("c.name")).alias("names"))


def append_curated(spark: SparkSession, root: str) -> DataFrame:
    """Every crawl's extracted records with its curated supplement appended."""
    t = Tables(spark, root)
    parts = []
    for key in (("nimbus", "api"), ("nimbus", "export"), ("stratus", "web"),
                ("cirrus", "web"), ("suite", "web")):
        rows = R.number_extracted(P.JOBS[key](t).rows)
        parts.append(rows.select("crawl_id", "origin", "idx", "id", "name", "summary", "url"))
    return reduce(DataFrame.unionByName, parts)


def curated_shadowing(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, ids both extracted and in the curated supplement."""
    rows = append_curated(spark, root)
    ex, cu = F.col("origin") == "extracted", F.col("origin") == "curated"
    per = rows.groupBy("crawl_id", "id").agg(
        F.count_if(ex).cast("int").alias("extracted_copies"),
        F.count_if(cu).cast("int").alias("curated_copies"),
        F.min_by(F.when(ex, F.struct("name")), F.when(ex, F.col("idx"))).alias("ex_first"),
        F.min_by(F.when(cu, F.struct("name")), F.when(cu, F.col("idx"))).alias("cu_first"))
    return per.where((F.col("extracted_copies") > 0) & (F.col("curated_copies") > 0)).select(
        "crawl_id", "id", "extracted_copies", "curated_copies",
        F.coalesce(F.col("ex_first.name") == F.col("cu_first.name"), F.lit(False))
        .alias("same_name"))


def cross_source_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Product names listed by more than one source in the published catalogs."""
    pub = refresh_catalogs(Tables(spark, root))[0].where(F.col("name").isNotNull())
    norm = X.case_fold(X.strip_ws(F.regexp_replace("name", f"{X.WS}+", " ")))
    return pub.groupBy(norm.alias("norm_name")).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("id")).alias("ids"),
    ).where(F.size("sources") >= 2)


def category_id_drift(spark: SparkSession, root: str) -> DataFrame:
    """Category ids whose display name changes between crawls, which silently splits a category."""
    return drifting_categories(catalog_rows(Tables(spark, root), ["id", "categories"]))


def drifting_categories(rows: DataFrame) -> DataFrame:
    """One row per source, drifting category id and name, from catalog rows of several crawls.

    An id drifts when two crawls that hold it give it different sets of names; a
    missing name counts as a name. Several names in every crawl alike are no drift.
    """
    listed = cut_lineage(rows.select("source", "crawl_id", "started_at", "id", F.explode("categories").alias("c")).select(
        "source", "crawl_id", "started_at", F.col("id").alias("service"), F.col("c.id").alias("category_id"),
        F.col("c.name").alias("name")).where(F.col("category_id").isNotNull()))
    names = listed.groupBy("source", "category_id", "crawl_id").agg(F.array_sort(F.collect_set(F.struct("name"))).alias("names"))
    drifting = names.groupBy("source", "category_id").agg(F.count_distinct("names").alias("n")).where("n > 1")
    return listed.join(drifting, ["source", "category_id"], "left_semi").groupBy("source", "category_id", "name").agg(
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
        F.count_distinct("crawl_id").cast("int").alias("crawls"), F.count_distinct("service").alias("services"))


def published_catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """Records added, removed or changed by the next publication, for review; publishes nothing."""
    t = Tables(spark, root)
    return catalog_diff(refresh_catalogs(Tables(spark, root))[0], earlier_publication(t))


def catalog_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """(source, id, change, fields) between two sets of catalogs, for the sources in ``new``.

    Of a repeated id the first record counts; records without an id are left out.
    """
    fields = ["name", "summary", "url", "categories", "tags"]

    def first(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("id").isNotNull()).groupBy("source", "id").agg(
            F.min_by(F.struct(*fields), "pos").alias(name))

    old = old.join(new.select("source").distinct(), "source", "left_semi")
    both = first(new, "new").join(first(old, "old"), ["source", "id"], "full_outer")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), f) for f in fields]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    out = both.select("source", "id", change.alias("change"), F.when(change == "changed", differ).otherwise(
        F.array().cast("array<string>")).alias("fields"))
    return out.where((F.col("change") != "changed") | (F.size("fields") > 0))


# ------------------------------------------------------------ lookups
def lookup_hits(spark: SparkSession, root: str) -> DataFrame:
    """How often each hand-kept lookup entry applies."""
    t = Tables(spark, root)
    lk = t.lookups
    kinds = ["name_override", "category_alias", "summary", "product_denylist",
             "category_denylist", "category_denyprefix"]
    entries = lk.where(F.col("kind").isin(kinds)).select("lookup_id", "source", "kind",
                                                         "lookup_key")
    winners = None
    for kind in ("name_override", "category_alias", "summary"):
        w = C.keyed_lookup(lk, kind).select("lookup_id", F.lit(True).alias("winner"))
        winners = w if winners is None else winners.unionByName(w)

    cirrus = J._clean_listings(spark, root, "sibling_cards").select(
        F.lit("name_override").alias("kind"), "source",
        X.clean_name(F.col("label"), "sibling_cards").alias("match"))
    suite = J._clean_listings(spark, root, "grouped_lists")
    aliases = suite.select(F.lit("category_alias").alias("kind"), "source",
                           X.collapse_whitespace(F.col("group_name")).alias("match"))
    summaries = suite.select(F.lit("summary").alias("kind"), "source",
                             X.key_from_label(F.col("label"), F.col("label_brand")).alias("match"))
    exact = cirrus.unionByName(aliases).unionByName(summaries).groupBy("kind", "source",
                                                                        "match").count()

    # Each denylist is counted on listings extracted without it, the other one still in force.
    none = F.array().cast("array<string>")

    def without(pages: DataFrame) -> DataFrame:
        return E.extract_listings(pages, "section_cards").where(F.col("defect").isNull())

    prod = without(J.layout_pages(t, "section_cards").withColumn("product_denylist", none)).select(
        F.lit("product_denylist").alias("kind"), F.lit("stratus").alias("source"),
        X.key_from_headline(F.col("raw_key")).alias("match"))
    catd = without(J.layout_pages(t, "section_cards", empty_denylists=True)).select(
        F.lit("category_denylist").alias("kind"), F.lit("stratus").alias("source"), F.col("section_id").alias("match"))
    denied = prod.unionByName(catd).groupBy("kind", "source", "match").count()
    sib = E.extract_listings(J.layout_pages(t, "sibling_cards", empty_denylists=True),
                             "sibling_cards").where(F.col("defect").isNull())
    prefix_entries = entries.where(F.col("kind") == "category_denyprefix")
    # Each container counts once for every deny-prefix it starts with; the
    # prefixes are the source's settings, so no join is needed to test them.
    matched = C.with_source_settings(sib, lk, "cirrus", "category_denyprefix").select(
        F.explode(F.filter("category_denyprefix",
                           lambda p: F.col("container_id").startswith(p))).alias("lookup_key"))
    pref = prefix_entries.where(F.col("source") == "cirrus").join(
        matched.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("prefix_hits")),
        "lookup_key", "inner").select("lookup_id", "prefix_hits")

    matches = exact.unionByName(denied)
    out = entries.join(matches.withColumnRenamed("match", "lookup_key"),
                       ["kind", "source", "lookup_key"], "left").join(
        winners, "lookup_id", "left").join(pref, "lookup_id", "left")
    keyed = F.col("kind").isin("name_override", "category_alias", "summary")
    hits = (F.when(F.col("kind") == "category_denyprefix", F.coalesce("prefix_hits", F.lit(0)))
            .when(keyed & F.col("winner").isNull(), F.lit(0))
            .otherwise(F.coalesce("count", F.lit(0))))
    return out.select("lookup_id", "source", "kind", "lookup_key",
                      hits.cast("long").alias("hits"))


# ------------------------------------------------------- approximations
def approx_distinct_products_per_crawl(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) per crawl,
    with partial aggregation before the shuffle."""
    t = Tables(spark, root)
    name = F.try_variant_get(F.try_parse_json("item_json"), "$.item.name", "string")
    return t.directory_items.groupBy("crawl_id").agg(
        F.approx_count_distinct(name, rsd=0.01).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("lines"))


def approx_page_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile page size per layout."""
    t = Tables(spark, root)
    size = F.length("body")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], 10_000)
    return t.snapshots.where(F.col("body").isNotNull()).groupBy("layout").agg(
        F.count(F.lit(1)).alias("pages"), q.alias("q")).select(
        "layout", "pages", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"))


def hot_products_in_feed(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1% of distinct feed lines.

    Counting per product aggregates map-side first, so even a product on a
    tenth of all lines reaches the reducers as one partial count per task.
    """
    typed = D.feed_lines(Tables(spark, root).directory_items).where(
        F.col("parsed") & F.col("product_name").isNotNull())
    counts = typed.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("product_name", (F.col("n") / total).alias("share")).where(
        F.col("share") >= 0.01)


# --------------------------------------------------------------- drift
#: Earlier crawls that a page is compared with, and how many there must be.
EARLIER_CRAWLS, FEWEST_CRAWLS = 10, 3


def html_layout_drift(spark: SparkSession, root: str) -> DataFrame:
    """Crawls whose pages no longer show the structure their extractor reads.

    Looks at the effective pages that the extractor reads, and counts the
    category blocks and cards of each. A page drifts when the extractor fails on
    it, when blocks or cards are missing, or when it has less than half the cards
    that the same page of the same site had in the crawls before.
    """
    t = Tables(spark, root)
    read = (F.col("status") == 200) | (F.col("layout") == "grid_cards")
    pages = effective_pages(t.snapshots.where((F.col("layout") != "directory_json") & F.col("body").isNotNull() & read))
    marks = {
        "section_cards": (F.col("sections"), F.col("section_cards")),
        "sibling_cards": (F.col("containers"), F.col("card_bodies")),
        "grouped_lists": (F.lit(1), F.col("list_items")),
        "grid_cards": (F.lit(1), F.col("grid_cards")),
    }
    blocks, cards = F.lit(None).cast("int"), F.lit(None).cast("int")
    for layout, (b, c) in marks.items():
        blocks = F.when(F.col("layout") == layout, b).otherwise(blocks)
        cards = F.when(F.col("layout") == layout, c).otherwise(cards)
    meta = pages.select("snapshot_id", "crawl_id", "source", "layout", "page_no", "fetched_at")
    per = E.page_profiles(pages).join(meta, "snapshot_id", "inner").select(
        *meta.columns, blocks.alias("blocks"), cards.alias("cards"))
    before = Window.partitionBy("source", "page_no").orderBy("fetched_at", "snapshot_id").rowsBetween(-EARLIER_CRAWLS, -1)
    usual = F.when(F.count("cards").over(before) >= FEWEST_CRAWLS, F.avg("cards").over(before))
    defects = None
    for layout in marks:
        rows = E.extract_listings(pages_with_defaults(t, pages, layout), layout).where(
            F.col("defect").isNotNull()).select("snapshot_id", "defect")
        defects = rows if defects is None else defects.unionByName(rows)
    out = per.withColumn("usual_cards", usual).join(defects, "snapshot_id", "left")
    ratio = F.col("cards") / F.greatest(F.col("usual_cards"), F.lit(1))
    reason = (F.when(F.col("defect").isNotNull(), F.concat(F.lit("defect:"), F.col("defect")))
              .when((F.col("blocks") == 0) | (F.col("cards") == 0), "markers_missing")
              .when(ratio < 0.5, "fewer_cards"))
    return out.select("crawl_id", "snapshot_id", "source", "layout", "page_no", "blocks",
                      "cards", "usual_cards", ratio.alias("card_ratio"),
                      reason.isNotNull().alias("drifted"), reason.alias("reason"))


def pages_with_defaults(t: Tables, pages: DataFrame, layout: str) -> DataFrame:
    """Pages of one layout with their source's parsing settings attached."""
    from catalogsmith.sources.snapshots import pages_with_settings
    return pages_with_settings(pages.where(F.col("layout") == layout), t.lookups)


# ------------------------------------------------------------- lineage
def service_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of (source, id) linked through shared URLs, however long the chain."""
    rows = catalog_rows(Tables(spark, root), ["id", "url"]).where(F.col("id").isNotNull())
    return lineage_groups(cut_lineage(rows.select("source", "id", "url").distinct()))


def lineage_groups(rows: DataFrame) -> DataFrame:
    """(source, id, lineage, members) of distinct (source, id, url) rows.

    Every id of a URL is linked with the URL's smallest id, so a URL that many
    ids share adds one link for each.
    """
    node = F.struct("source", "id")
    smallest = rows.where(F.col("url").isNotNull()).groupBy("source", "url").agg(F.min("id").alias("first"))
    links = rows.join(smallest, ["source", "url"]).select(node.alias("a"), F.struct("source", F.col("first").alias("id")).alias("b"))
    groups = connected_components(links).select("node.source", "node.id", F.col("component.id").alias("lineage"))
    named = rows.select("source", "id").distinct().join(groups, ["source", "id"], "left").withColumn(
        "lineage", F.coalesce("lineage", "id"))
    size = named.groupBy("source", "lineage").agg(F.count(F.lit(1)).cast("int").alias("members"))
    return named.join(size, ["source", "lineage"]).select("source", "id", "lineage", "members")


# ----------------------------------------------------- near duplicates
def near_duplicate_services(spark: SparkSession, root: str,
                            threshold: float = 0.8) -> DataFrame:
    """Pairs of ids in a source's published catalog with near-identical names.

    Exact set-similarity join on character 3-grams with prefix filtering:
    grams are ordered rarest first, and two sets with Jaccard >= t must
    share one of the first |s| - ceil(t*|s|) + 1 grams of each set, so only
    pairs sharing a rare prefix gram are compared. A length filter drops
    pairs whose sizes alone rule out the threshold; survivors are verified
    exactly.
    """
    pub = refresh_catalogs(Tables(spark, root))[0].where(F.col("name").isNotNull())
    first = cut_lineage(pub.groupBy("source", "id").agg(F.min_by("name", "pos").alias("name")))
    norm = F.concat(F.lit(" "), X.case_fold(F.regexp_replace("name", f"{X.WS}+", " ")),
                    F.lit(" "))
    withn = first.withColumn("norm", norm)
    grams = withn.select("source", "id", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("norm") - 2, F.lit(1))),
        lambda i: F.substring("norm", i, 3)))).alias("g"))
    freq = grams.groupBy("source", "g").agg(F.count(F.lit(1)).alias("df"))
    ranked = grams.join(freq, ["source", "g"])
    sets = ranked.groupBy("source", "id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("df", "g"))),
                    lambda x: x["g"]).alias("gs"))
    sets = cut_lineage(sets.withColumn("n", F.size("gs")))
    plen = F.col("n") - F.ceil(F.col("n") * threshold) + 1
    prefix = sets.select("source", "id", "n", F.explode(F.slice("gs", 1, plen)).alias("g"))
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = a.join(b, (F.col("a.source") == F.col("b.source")) & (F.col("a.g") == F.col("b.g"))
                  & (F.col("a.id") < F.col("b.id"))
                  & (F.col("a.n") >= F.col("b.n") * threshold)
                  & (F.col("b.n") >= F.col("a.n") * threshold)).select(
        F.col("a.source").alias("source"), F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b")).distinct()
    sa = sets.select("source", F.col("id").alias("id_a"), F.col("gs").alias("ga"))
    sb = sets.select("source", F.col("id").alias("id_b"), F.col("gs").alias("gb"))
    pairs = cand.join(sa, ["source", "id_a"]).join(sb, ["source", "id_b"])
    inter = F.size(F.array_intersect("ga", "gb"))
    sim = inter / (F.size("ga") + F.size("gb") - inter)
    return pairs.select("source", "id_a", "id_b", sim.cast("double").alias("similarity")).where(
        F.col("similarity") >= threshold)
