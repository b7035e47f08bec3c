"""Per-source configuration and hand-kept lookup lists, from the lookups table.

Single-valued settings (layout, tag prefix, URL base, root class, ...) become
columns of one row per source; list settings (denylists, excluded tags)
become array columns. That table has one row per configured source; after a
size check it is kept as a small local table. Jobs over several sources
broadcast-join it by ``source``; a job over one known source attaches that
source's settings as literals. Either way the settings travel with the rows
into every task, including the Python page parsers. Keyed lists (name
overrides, category aliases, summaries) stay tables and are joined on their
key behind a size check.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsmith.session import bounded_broadcast, small_table

# Settings with one value per source: (column, lookup kind).
SCALAR_KINDS = [
    ("layout", "layout"),
    ("tag_prefix", "tag_prefix"),
    ("url_base", "url_base"),
    ("directory_id", "directory_id"),
    ("locale", "locale"),
    ("category_namespace", "category_namespace"),
    ("item_limit", "item_limit"),
    ("tracking_suffix", "tracking_suffix"),
    ("root_class", "root_class"),
    ("label_brand", "label_brand"),
    ("grid_label", "grid_label"),
]
# Settings that are lists: (column, lookup kind, field holding the member).
LIST_KINDS = [
    ("excluded_tags", "excluded_tag", "value"),
    ("category_denylist", "category_denylist", "lookup_key"),
    ("product_denylist", "product_denylist", "lookup_key"),
    ("category_denyprefix", "category_denyprefix", "lookup_key"),
]
# Keyed lists joined by their key.
KEYED_KINDS = ("name_override", "category_alias", "summary", "grid_category")

# What each source does when its crawl fails: 'empty' withholds the catalog
# and goes on; 'raise' reports an error (the source script would stop).
FAILURE_POLICY = {
    "nimbus": "empty",
    "stratus": "empty",
    "cirrus": "empty",
    "suite": "raise",
    "ember": "raise",
}


# Up to this many sources, their settings are kept as a local table.
FEW_SOURCES = 10_000

# Settings by lookups table. A table object belongs to one job (``Tables.lookups``), so a job
# computes its settings once and the next job reads the stored lookups again.
_SETTINGS: WeakKeyDictionary = WeakKeyDictionary()


def source_config(lookups: DataFrame) -> DataFrame:
    """One row per source with its settings as columns.

    A setting given twice takes the row with the smallest lookup_id.
    """
    if lookups not in _SETTINGS:
        settings = _source_config(lookups)
        small = small_table(settings, FEW_SOURCES)
        _SETTINGS[lookups] = settings if small is None else small
    return _SETTINGS[lookups]


def _source_config(lookups: DataFrame) -> DataFrame:
    aggs = []
    for name, kind in SCALAR_KINDS:
        aggs.append(
            F.min_by(F.when(F.col("kind") == kind, F.col("value")),
                     F.when(F.col("kind") == kind, F.col("lookup_id"))).alias(name)
        )
    for name, kind, field in LIST_KINDS:
        member = F.when((F.col("kind") == kind) & F.col(field).isNotNull(), F.col(field))
        aggs.append(F.array_sort(F.collect_set(member)).alias(name))
    grid = F.col("kind") == "grid_category"
    aggs.append(F.min_by(F.when(grid, F.col("lookup_key")),
                         F.when(grid, F.col("lookup_id"))).alias("grid_category_id"))
    aggs.append(F.min_by(F.when(grid, F.col("value")),
                         F.when(grid, F.col("lookup_id"))).alias("grid_category_name"))
    cfg = lookups.groupBy("source").agg(*aggs)
    policy = F.create_map(*[x for kv in FAILURE_POLICY.items() for x in map(F.lit, kv)])
    return cfg.withColumn("item_limit", F.col("item_limit").cast("int")).withColumn(
        "policy", F.coalesce(F.element_at(policy, F.col("source")), F.lit("empty"))
    )


def with_config(df: DataFrame, lookups: DataFrame, *columns: str) -> DataFrame:
    """Attach the named settings of each row's source as columns."""
    cfg = source_config(lookups).select("source", *columns)
    return df.join(bounded_broadcast(cfg, 10_000), "source", "left")


def with_source_settings(df: DataFrame, lookups: DataFrame, source: str, *columns,
                         **renamed) -> DataFrame:
    """Attach settings of one known source as literal columns.

    When every row belongs to the same source, its settings are constants of
    the plan: literals need no join (a join on a constant key would become a
    nested-loop join) and let the optimizer fold them into expressions.
    ``renamed`` maps output names to setting names. A source without settings
    gets nulls.
    """
    cfg = source_config(lookups)
    types = {f.name: f.dataType for f in cfg.schema.fields}
    rows = cfg.where(F.col("source") == source).collect()
    values = rows[0].asDict() if rows else {}
    wanted = [(c, c) for c in columns] + list(renamed.items())
    return df.select("*", *[_literal(values.get(setting), types[setting]).alias(name)
                            for name, setting in wanted])


def _literal(value, data_type):
    if isinstance(value, list):
        return F.array(*[F.lit(v) for v in value]).cast(data_type)
    return F.lit(value).cast(data_type)


def keyed_lookup(lookups: DataFrame, kind: str) -> DataFrame:
    """A keyed list as (source, lookup_key, value, lookup_id), one row per key.

    If several rows share a key, the smallest lookup_id wins.
    """
    rows = lookups.where(F.col("kind") == kind)
    return rows.groupBy("source", "lookup_key").agg(
        F.min_by("value", "lookup_id").alias("value"),
        F.min("lookup_id").alias("lookup_id"),
    )
