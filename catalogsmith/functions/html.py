"""Per-page HTML helpers that run inside Arrow tasks.

Pages are parsed with the standard library's ``html.parser`` into a light
element tree. The builder is forgiving the way browsers are for the markup
that crawled pages contain: void elements never take children, a new block
closes an open paragraph, a new list item closes the open one, an end tag
closes everything opened after its element, a stray end tag is ignored and
whatever is still open at the end of a cut-off page is closed there.
Character and entity references are decoded; comments are kept as markers
so that child counts stay faithful, but they never contribute text, and
neither do scripts, styles or templates.

These helpers are small per-row functions; the rows, their order and their
grouping are all handled by Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog dd div dl dt fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main "
        "menu nav ol p pre section table ul"
    ).split()
)
# Elements an implied end does not look past.
SCOPE = frozenset("html table td th caption marquee object applet template button".split())
LIST_SCOPE = SCOPE | {"ol", "ul"}
NO_TEXT = frozenset(("script", "style", "template"))


class Comment:
    """A comment node: counts as a child, never as text."""

    __slots__ = ("data",)

    def __init__(self, data: str):
        self.data = data


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- navigation -------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, tag: str, pred=None):
        return [e for e in self.iter() if e.tag == tag and (pred is None or pred(e))]

    def find(self, tag: str, pred=None):
        for e in self.iter():
            if e.tag == tag and (pred is None or pred(e)):
                return e
        return None

    def parent_of(self, tag: str):
        p = self.parent
        while p is not None and p.tag != tag:
            p = p.parent
        return p

    def next_element_sibling(self):
        if self.parent is None:
            return None
        siblings = self.parent.children
        i = next(k for k, s in enumerate(siblings) if s is self)
        for s in siblings[i + 1:]:
            if isinstance(s, Element):
                return s
        return None

    def has_class(self, token: str) -> bool:
        return token in self.attrs.get("class", "").split()

    # -- text ---------------------------------------------------------------
    def text(self) -> str:
        out: list[str] = []
        waiting: list = [self]  # a stack, because markup can be nested deeper than Python calls
        while waiting:
            node = waiting.pop()
            if isinstance(node, str):
                out.append(node)
            elif isinstance(node, Element) and (node is self or node.tag not in NO_TEXT):
                waiting.extend(reversed(node.children))
        return "".join(out)

    def single_string(self):
        """The one text this element holds through single children, else None.

        An element with exactly one child node holds that child's text if the
        child is text, or recursively what that child holds.
        """
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, str):
                return child
            if isinstance(child, Comment):
                return None
            node = child


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _in_scope(self, tag: str, boundary) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in boundary:
                return -1
        return -1

    def _close_to(self, i: int) -> None:
        del self.stack[i:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._in_scope("p", SCOPE)
            if i > 0:
                self._close_to(i)
        if tag == "li":
            i = self._in_scope("li", LIST_SCOPE)
            if i > 0:
                self._close_to(i)
        elif tag in ("dd", "dt"):
            for other in ("dd", "dt"):
                i = self._in_scope(other, SCOPE)
                if i > 0:
                    self._close_to(i)
        amap: dict = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        parent = self.stack[-1]
        el = Element(tag, amap, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse_html(markup: str) -> Element:
    """Parse markup into an element tree rooted at a document node."""
    builder = _TreeBuilder()
    builder.feed(markup)
    builder.close()
    return builder.root


class _TextOnly(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in NO_TEXT:
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in NO_TEXT and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def markup_text(markup: str) -> str:
    """Concatenated text content of a markup fragment."""
    if "<" not in markup and "&" not in markup:
        return markup
    p = _TextOnly()
    p.feed(markup)
    p.close()
    return "".join(p.parts)


def html_to_text(value):
    """Markup to one line of text: '' for null or empty, else the text
    content with every LF and CR deleted and white space stripped."""
    if not value:
        return ""
    return markup_text(value).replace("\n", "").replace("\r", "").strip()
