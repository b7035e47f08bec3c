"""Page extraction as Arrow tasks: one stored page in, its listing rows out.

Pages are spread over many tasks before parsing (one page is one unit of
work, so parallelism comes from the page count), and only the columns the
parser needs cross into Python. Every extractor keeps the page keys
(snapshot_id, crawl_id, page_no) on its rows, so Spark does all grouping and
ordering afterwards.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogsmith.functions import html as H
from catalogsmith.functions import layouts as L
from catalogsmith.session import ship_package, task_count

PAGE_KEYS = [
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
]
S = T.StringType()

SECTION_SCHEMA = T.StructType(PAGE_KEYS + [
    T.StructField("pos", T.IntegerType()),
    T.StructField("section_id", S), T.StructField("section_name", S),
    T.StructField("raw_key", S), T.StructField("name", S), T.StructField("summary", S),
    T.StructField("href", S), T.StructField("defect", S),
])
SIBLING_SCHEMA = T.StructType(PAGE_KEYS + [
    T.StructField("pos", T.IntegerType()),
    T.StructField("container_id", S), T.StructField("category_name", S),
    T.StructField("label", S), T.StructField("href", S), T.StructField("summary", S),
    T.StructField("defect", S),
])
GROUP_SCHEMA = T.StructType(PAGE_KEYS + [
    T.StructField("pos", T.IntegerType()), T.StructField("group_no", T.IntegerType()),
    T.StructField("group_name", S), T.StructField("name", S), T.StructField("href", S),
    T.StructField("label", S), T.StructField("defect", S),
])
GRID_SCHEMA = T.StructType(PAGE_KEYS + [
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", S), T.StructField("href", S), T.StructField("summary", S),
    T.StructField("defect", S),
])
SKIP_SCHEMA = T.StructType(PAGE_KEYS[:1] + [
    T.StructField("rule", S), T.StructField("dropped", T.IntegerType()),
])
DENIED_SCHEMA = T.StructType(PAGE_KEYS[:1] + [
    T.StructField("card_no", T.IntegerType()), T.StructField("section_id", S),
    T.StructField("raw_key", S), T.StructField("key", S),
])
PROFILE_SCHEMA = T.StructType(PAGE_KEYS[:1] + [
    T.StructField(n, T.IntegerType()) for n in (
        "sections", "section_cards", "containers", "card_bodies", "grid_cards",
        "list_items", "elements")
])

_ARROW = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
          T.BooleanType: pa.bool_()}


def arrow_schema(schema: T.StructType) -> pa.Schema:
    """The Arrow schema matching a Spark struct schema."""
    return pa.schema([pa.field(f.name, _ARROW[type(f.dataType)]) for f in schema.fields])


def spread(pages: DataFrame, *keys: str) -> DataFrame:
    """Hash-distribute pages over ``task_count`` tasks before heavy parsing."""
    n = task_count(pages.sparkSession)
    return pages.repartition(n, *(keys or ("snapshot_id",)))


def _page_mapper(layout: str, schema: T.StructType, mode: str):
    """Build the per-batch function for one layout.

    ``mode`` is 'rows' (listings or defect row), 'skips' (per-rule counts of
    elements dropped by skip rules) or 'denied' (cards removed by the product
    denylist).
    """
    out_schema = arrow_schema(schema)
    names = out_schema.names

    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            n = batch.num_rows
            out = {k: [] for k in names}
            for i in range(n):
                body = cols["body"][i]
                keys = {"snapshot_id": cols["snapshot_id"][i],
                        "crawl_id": cols["crawl_id"][i],
                        "page_no": cols["page_no"][i]}
                if body is None:
                    continue
                if mode == "denied":
                    denied = L.denied_section_cards(
                        body, cols["category_denylist"][i], cols["product_denylist"][i])
                    rows, skips = [], []
                elif layout == "section_cards":
                    rows, skips = L.section_cards(
                        body, cols["category_denylist"][i], cols["product_denylist"][i])
                elif layout == "sibling_cards":
                    rows, skips = L.sibling_cards(body, cols["category_denyprefix"][i])
                elif layout == "grouped_lists":
                    rows, skips = L.grouped_lists(body, cols["root_class"][i])
                elif layout == "grid_cards":
                    rows, skips = L.grid_cards(body)
                else:
                    raise ValueError(layout)
                if mode == "rows":
                    emit = [{**keys, **r} for r in rows]
                elif mode == "skips":
                    if rows and rows[0].get("defect"):
                        continue
                    counts = {}
                    for rule in skips:
                        counts[rule] = counts.get(rule, 0) + 1
                    emit = [{"snapshot_id": keys["snapshot_id"], "rule": r, "dropped": c}
                            for r, c in counts.items()]
                else:
                    emit = [{"snapshot_id": keys["snapshot_id"], "card_no": a[0],
                             "section_id": a[1], "raw_key": a[2], "key": a[3]}
                            for a in denied]
                for r in emit:
                    for k in names:
                        out[k].append(r.get(k))
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return run


_SCHEMAS = {
    "section_cards": SECTION_SCHEMA,
    "sibling_cards": SIBLING_SCHEMA,
    "grouped_lists": GROUP_SCHEMA,
    "grid_cards": GRID_SCHEMA,
}
_SETTINGS = {
    "section_cards": ["category_denylist", "product_denylist"],
    "sibling_cards": ["category_denyprefix"],
    "grouped_lists": ["root_class"],
    "grid_cards": [],
}


def _inputs(pages: DataFrame, layout: str) -> DataFrame:
    ship_package(pages.sparkSession)
    cols = ["snapshot_id", "crawl_id", "page_no", "body"] + _SETTINGS[layout]
    return spread(pages.select(*cols))


def extract_listings(pages: DataFrame, layout: str) -> DataFrame:
    """Listing rows (or one defect row) of every page of ``layout``.

    ``pages`` carries snapshot_id, crawl_id, page_no, body and the layout's
    settings as columns (see ``sources.config``).
    """
    schema = _SCHEMAS[layout]
    return _inputs(pages, layout).mapInArrow(_page_mapper(layout, schema, "rows"), schema)


def extract_skips(pages: DataFrame, layout: str) -> DataFrame:
    """Per page and skip rule, how many elements the rule drops."""
    return _inputs(pages, layout).mapInArrow(_page_mapper(layout, SKIP_SCHEMA, "skips"),
                                             SKIP_SCHEMA)


def extract_denied_cards(pages: DataFrame) -> DataFrame:
    """Section cards removed by the product denylist, by card number."""
    return _inputs(pages, "section_cards").mapInArrow(
        _page_mapper("section_cards", DENIED_SCHEMA, "denied"), DENIED_SCHEMA)


def page_profiles(pages: DataFrame) -> DataFrame:
    """Structural marker counts of every page (for layout drift checks)."""
    out_schema = arrow_schema(PROFILE_SCHEMA)

    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            out = {k: [] for k in out_schema.names}
            for sid, body in zip(cols["snapshot_id"], cols["body"]):
                if body is None:
                    continue
                counts = L.layout_profile(body)
                out["snapshot_id"].append(sid)
                for k, v in counts.items():
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    ship_package(pages.sparkSession)
    return spread(pages.select("snapshot_id", "body")).mapInArrow(run, PROFILE_SCHEMA)


@F.pandas_udf(T.StringType())
def html_to_text(values):
    """Markup to plain one-line text (Arrow-batched)."""
    return values.map(H.html_to_text, na_action=None)
