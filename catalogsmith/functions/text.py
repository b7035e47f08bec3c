"""Column expressions for product keys, names, summaries and URLs.

Each rule is a chain of built-in string functions, so it runs inside the
JVM's generated code. "Strip" follows Python's notion of white space, which is
wider than Spark's ``trim`` (that removes only U+0020); ``WS`` below is that
character class as a Java regular expression. Anchors use ``\\z`` because
``$`` also matches before a final line feed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip/str.split treat as white space.
WS = (
    "[\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def strip_ws(c) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+\\z", "")


def rstrip_ws(c) -> Column:
    """Remove white space at the end only."""
    return F.regexp_replace(_col(c), f"{WS}+\\z", "")


def delete(c, text) -> Column:
    """Delete every occurrence of a literal string (case-sensitive)."""
    return F.replace(_col(c), _lit(text), F.lit(""))


def substitute(c, old, new) -> Column:
    """Replace every occurrence of a literal string, left to right."""
    return F.replace(_col(c), _lit(old), _lit(new))


def key_from_name(c) -> Column:
    """Spaces to hyphens, commas dropped, '&' spelled out, lower case.

    Nothing is trimmed. Used for directory item keys and for category ids
    derived from names.
    """
    c = substitute(_col(c), " ", "-")
    c = delete(c, ",")
    c = substitute(c, "&", "and")
    return F.lower(c)


#: What characters of a card headline become in its key; those that vanish come last.
HEADLINE_CHARACTERS = {".": "-", " ": "-", "(": "", ")": "", "*": ""}


def key_from_headline(c) -> Column:
    """Card headline to key: no white space at the end, ``HEADLINE_CHARACTERS``, lower case."""
    old, new = ("".join(part) for part in (HEADLINE_CHARACTERS, HEADLINE_CHARACTERS.values()))
    return F.lower(F.translate(rstrip_ws(c), old, new))


def key_from_label(c, brand) -> Column:
    """Click-tracking label to key; ``brand`` is the site's brand word."""
    c = delete(_col(c), "connect: ")
    c = delete(c, brand)
    c = strip_ws(c)
    c = substitute(c, " ", "-")
    c = delete(c, ",")
    c = substitute(c, "&", "and")
    c = delete(c, "/products")
    c = delete(c, "/")
    return F.lower(c)


def key_from_url(c) -> Column:
    """Product key from an absolute product URL.

    The piece after the first '/products/', '/services/' or '/features/';
    without one, the second-to-last '/' piece. Then cut at '/?', drop
    trailing '/', and join what is left with '-'. No case change.
    """
    c = _col(c)
    pieces = F.split(c, "/products/|/services/|/features/", -1)
    slash_pieces = F.split(c, "/", -1)
    token = F.when(F.size(pieces) >= 2, F.get(pieces, 1)).otherwise(
        F.when(F.size(slash_pieces) >= 2, F.try_element_at(slash_pieces, F.lit(-2)))
    )
    token = F.substring_index(token, "/?", 1)
    token = F.regexp_replace(token, "/+\\z", "")
    return substitute(token, "/", "-")


def key_from_href(c, label) -> Column:
    """Grid-card key: drop '/products/' and the site label, then leading '-'."""
    c = delete(F.coalesce(_col(c), F.lit("")), "/products/")
    c = delete(c, label)
    return F.regexp_replace(c, "^-+", "")


def collapse_whitespace(c) -> Column:
    """Strip, delete line feeds, then collapse white-space runs to one space."""
    c = strip_ws(c)
    c = delete(c, "\n")
    return F.regexp_replace(c, f"{WS}+", " ")


# Preview markers the sibling-card site puts into product names.
PREVIEW_MARKERS = ["ᴾᴿᴱⱽᴵᴱᵂ", "PREVIEW"]
PREVIEW_WORD = "Preview"
# The grid site pads wrapped names with this many spaces.
GRID_NAME_GAP = 25


def clean_name(c, profile: str) -> Column:
    """Clean a product name by source profile (see ``PROFILES``)."""
    c = _col(c)
    if profile == "sibling_cards":
        for marker in PREVIEW_MARKERS:
            c = substitute(c, marker, PREVIEW_WORD)
        return c
    if profile == "section_cards":
        return delete(strip_ws(c), "*")
    if profile == "grid_cards":
        c = strip_ws(delete(c, "\n"))
        return substitute(c, " " * GRID_NAME_GAP, "-")
    if profile == "grouped_lists":
        return collapse_whitespace(c)
    raise ValueError(f"no name rule for {profile}")


def clean_summary(c, profile: str) -> Column:
    """Clean a product summary by source profile."""
    c = strip_ws(c)
    if profile == "sibling_cards":
        return F.regexp_replace(c, "\\.\\z", "")
    if profile == "section_cards":
        return F.coalesce(c, F.lit(""))
    return c


def absolutize_url(c, base, profile: str) -> Column:
    """Prefix the site base unless the link already looks absolute.

    Plain concatenation, as the sites' own scripts do: 'http://x' is
    prefixed too and '..' is not resolved.
    """
    c = _col(c)
    base = _lit(base)
    if profile == "grid_cards":
        return F.when(c.startswith("https://"), c).otherwise(F.concat(base, c))
    if profile == "grouped_lists":
        return F.when(c.startswith("https"), c).otherwise(
            F.concat(base, F.regexp_replace(c, "^[./]+", ""))
        )
    return F.when(c.startswith("https"), c).otherwise(F.concat(base, c))


def strip_tracking(c, suffix) -> Column:
    """Delete every occurrence of the click-tracking suffix."""
    return delete(c, suffix)


def case_fold(c) -> Column:
    """Full Unicode case folding, which built-in functions lack. Apply it to few columns of distinct values."""

    @F.arrow_udf("string")
    def fold(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.casefold() for v in values.to_pylist()], pa.string())

    return fold(_col(c))
