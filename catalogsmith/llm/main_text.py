"""Extract the main text of web pages by the ratios of their tag paths.

Blocks of one kind on a page (paragraphs, menu entries, notices) share a tag
path from the root. Running text has long blocks with much punctuation; menus
and notices don't. Text length and punctuation are therefore added up per path,
smoothed over neighbouring blocks and fused to one score, and blocks below a
threshold go. Article and main elements add to the score, and each one with a
block above the threshold is kept. On other pages the smallest part that holds
most of the score is the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsmith.llm.words import chunks, prepare

#: Elements whose content is markup, code or controls.
NO_TEXT = "script style title textarea noscript template svg iframe object select button canvas audio video".split()
#: Elements around an article.
AROUND = frozenset("nav header footer aside form dialog menu".split())
#: Words in class, id or role that name parts around an article.
AROUND_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
cookie cookies consent gdpr notice popup modal alert menu nav navbar navigation breadcrumb breadcrumbs sidebar
complementary footer contentinfo masthead header comment comments discussion disqus respond replies share sharing
social related recommended newsletter subscribe signup login search pagination pager toolbar skip""".split())
#: Words that go with those in names such as share-buttons.
CONTROLS = frozenset("bar block box button buttons container form inline inner link links list post posts section site unit widget wrapper".split())
COMMENT_WORDS = frozenset("comment comments discussion disqus respond replies".split())
BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody
tfoot tr td th blockquote pre figure figcaption address details summary fieldset legend hr center head""".split()) | AROUND
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements made for text: a short one belongs to the article around it. Others must score themselves.
FOR_TEXT = frozenset("p li dt dd td th caption blockquote pre figcaption summary address".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: An open element that ends when the next of its kind begins, and where that search stops.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
            "td": ("td th", "tr"), "th": ("td th", "tr"), "option": ("option", "select")}
SIBLINGS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in SIBLINGS.items()}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(NO_TEXT)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")

#: Share of the score that the article's part of the page holds at least.
MOST = 0.8
#: Smallest score kept, as a share of the mean.
THRESHOLD = 0.5
#: Text in an article or main element scores this many times as much.
MARKED = 1.5


@dataclass
class Block:
    """A run of text without a block element inside."""

    node: int
    path: int
    tag: str
    linked: int = 0
    parts: list[str] = field(default_factory=list)
    text: str = ""


@dataclass
class Element:
    tag: str
    node: int
    path: int
    outside: str = ""  # "", or why its text is no article: "element", "name" or "comment"


def _outside(tag: str, attributes: str, parent: str, in_article: bool) -> str:
    """Whether an element lies around the article, by its tag, names and parent."""
    if parent in ("element", "comment") or parent and tag not in ("article", "main"):
        return parent
    if tag == "header" and in_article:
        return ""  # holds the headline
    if tag in AROUND or _HIDDEN.search(attributes):
        return "element"
    own = [x.strip("\"'") for value in _NAMES.findall(attributes) for x in value.lower().split()]
    parts = [re.split(r"[^a-z]+", x) for x in own]
    # Inside an article, one such word in a longer name says little: share-price is no share button.
    names = {w for x in parts if not in_article or all(w in AROUND_WORDS or w in CONTROLS for w in x if w) for w in x}
    if names & COMMENT_WORDS:
        return "comment"
    if tag in ("html", "body", "article", "main") or names & {"has", "no", "with"}:
        return ""
    return "name" if names & (AROUND_WORDS - {"header"} if in_article else AROUND_WORDS) else ""


def page_blocks(html: str) -> tuple[list[Block], list[int], dict[int, str], set[int]]:
    """(blocks of text that may belong to an article, parent of every element, article elements with their tags, page elements)."""
    parents, articles, whole = [0], {}, {0}
    paths: dict[tuple, int] = {}
    open_ = [Element("", 0, 0)]
    blocks: list[Block] = []
    inside = links = 0  # open articles and links
    now: Block | None = None

    def close(to: int) -> None:
        nonlocal inside, links
        for element in open_[to:]:
            inside -= element.tag in ("article", "main")
            links -= element.tag == "a"
        del open_[to:]

    at = 0
    for match in [*_TAG.finditer(html), None]:
        text = html[at: match.start() if match else len(html)]
        if text and not open_[-1].outside:
            if now is None:
                holder = next(e for e in reversed(open_) if e.tag in BLOCKS or not e.tag)
                blocks.append(now := Block(holder.node, holder.path, holder.tag))
            text = unescape(text) if "&" in text else text
            now.parts.append(text)
            now.linked += len(text.strip()) if links else 0
        if match is None:
            break
        at = match.end()
        ending, tag, attributes = match[2], (match[3] or "").lower(), match[4] or ""
        if tag in BLOCKS:
            now = None
        if tag == "br" and now:
            now.parts.append(" ")
        if not tag or tag in VOID:
            continue
        if ending:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    close(k)
                    break
                if tag not in BLOCKS and open_[k].tag in BLOCKS:
                    break
            continue
        same, scope = SIBLINGS.get(tag, (frozenset("p") if tag in BLOCKS else (), BLOCKS - {"p"}))
        for k in range(len(open_) - 1, 0, -1) if same else ():
            if open_[k].tag in same:
                close(k)
                break
            if open_[k].tag in scope:
                break
        outside = _outside(tag, attributes, open_[-1].outside, inside > 0)
        # Numbers in names tell apart elements of one kind.
        names = tuple(re.sub(r"\d+", "", x) for x in _NAMES.findall(attributes)) if tag in BLOCKS else ()
        path = paths.setdefault((open_[-1].path, tag, names), len(paths) + 1)
        open_.append(Element(tag, len(parents), path, outside))
        parents.append(open_[-2].node)
        inside += tag in ("article", "main")
        links += tag == "a"
        if tag in ("article", "main") and not outside:
            articles[len(parents) - 1] = tag
        elif tag in ("html", "body"):
            whole.add(len(parents) - 1)
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in blocks if b.text], parents, articles, whole


def path_scores(blocks: list[Block]) -> np.ndarray:
    """One score per block: its path's text and punctuation, smoothed and fused."""
    _, path, n = np.unique([b.path for b in blocks], return_inverse=True, return_counts=True)
    text = np.array([max(len(b.text) - b.linked, 0) for b in blocks], float)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) for b in blocks], float)

    def smoothed(values: np.ndarray) -> np.ndarray:
        ratio = (np.bincount(path, values) / n)[path]
        padded = np.pad(ratio, 1, mode="edge")
        return (padded[:-2] + 4 * ratio + padded[2:]) / 6

    return smoothed(text) * (1 + smoothed(marks))


def main_text(html: str | None) -> str:
    """The article of a page, blocks joined by an empty line; empty if there is none."""
    blocks, parents, articles, whole = page_blocks(html or "")
    if not blocks:
        return ""
    score = path_scores(blocks)
    nodes = [b.node for b in blocks]
    inner = np.zeros(len(parents), int)  # the innermost article element around each element
    for node in range(1, len(parents)):  # parents come before their children
        inner[node] = node if node in articles else inner[parents[node]]
    article = inner[nodes]
    unlinked = np.array([b.linked < len(b.text) for b in blocks])
    high = unlinked & (score * np.where(article > 0, MARKED, 1) >= THRESHOLD * score.mean())
    short = np.array([b.tag in HEADINGS or b.tag in FOR_TEXT and 2 * b.linked < len(b.text) for b in blocks])
    if (high & (article > 0)).any():
        # Nothing inside an article is dropped for being short or a link.
        whole_article = np.array([articles.get(n) == "article" for n in article])
        keep = high | (short | whole_article) & (article > 0) & np.isin(article, article[high])
        return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)
    held = np.zeros(len(parents))
    np.add.at(held, nodes, score)
    for node in range(len(parents) - 1, 0, -1):
        held[parents[node]] += held[node]
    chosen = max(np.flatnonzero(held >= MOST * held[0]), default=0)
    single = len({b.node for b in blocks if b.node == chosen}) == 1 and parents[chosen]
    chosen = parents[chosen] if single else chosen
    part = np.zeros(len(parents), bool)
    part[chosen] = True
    for node in range(1, len(parents)):
        part[node] |= part[parents[node]]
    keep = part[nodes] & unlinked & (high | short)
    if chosen in whole and keep.any():
        # From the first to the last block of a kept path: headings and short paragraphs between belong to it.
        ends = np.flatnonzero(keep & (score >= THRESHOLD * score[keep].mean()))
        first = ends[0]
        while first and keep[first - 1] and blocks[first - 1].tag in HEADINGS:
            first -= 1
        keep[:first] = keep[ends[-1] + 1:] = False
    return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the article of every page; null and empty pages have an empty text.

    Repeated rows are extracted each for itself, and columns other than
    page_id, url and html are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            text = pa.array([main_text(html) for html in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), text], ["page_id", "url", "text"])

    prepare(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
