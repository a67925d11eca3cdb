"""Extract the main text of web pages by scoring the containers of their paragraphs.

Each paragraph gives points, for its length and its commas, to the elements around it, fewer
the further out they are.  Links take points away.  The best element is the article, and
those of its siblings that read like it belong to it.

Elements that are named like a page's surroundings are left out, unless they turn out to hold
the article: some pages are one form, and some class names tell a layout, not a content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements that never hold the article's text.
SKIPPED = set(
    "aside button canvas datalist dialog embed fieldset footer form head header iframe input label map menu nav noframes noscript "
    "object script select style svg template textarea title".split()
)

# Those that may still be around the article.
WRAPPERS = {"aside", "fieldset", "footer", "form", "header"}

# Elements whose text stands apart from what is around them.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Elements whose start ends an open paragraph.
PARAGRAPH_ENDS = BLOCKS - {"br", "caption", "td", "th", "tr", "tbody", "thead", "tfoot", "body", "html"}



def _named(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.I)


# Words in classes and ids of a page's surroundings, which layouts around the article also have in theirs.
LAYOUT = _named(r"banner|footer|header|login|masthead|menu|modal|nav\w*|sidebar|toolbar|widget")

# Those of texts that readers or advertisers add to the article.
ADDED = _named(
    r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|"
    r"share|sharing|signup|social|sponsor\w*|subscribe"
)
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search", "toolbar"}

# What looks like surroundings holds the article if it has so many times the points of all text outside
# of such elements; with an article or main element, while there is none outside, more points are enough.
# What looks like added text never does, unless the page has no other.
WRAPPER_LEAD = 4

# A sibling belongs to the article from this share of its points.
SIBLING_SHARE = 0.2
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """An element with its children and texts in page order.

    A ``skipped`` one is left out with all it holds; a ``doubtful`` one only if the article isn't in it.  ``added`` ones are
    doubtful ones named like comments, adverts or notices.  Elements of the same ``kind`` have the same tag and class.
    """

    tag: str
    parent: Element | None
    skipped: bool = False
    doubtful: bool = False
    added: bool = False
    kind: tuple = ()
    content: list = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0


class PageTree(HTMLParser):
    """The tree of a page, without what can't be part of the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.times_open: Counter = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in PARAGRAPH_ENDS:
            self._end("p", BLOCKS - {"p"})
        if tag in ("li", "dd", "dt", "tr", "td", "th", "option"):
            self._end(tag, {"ul", "ol", "dl", "table"} if tag not in ("td", "th") else {"tr", "table"})
        names = dict(attrs)
        hidden = "hidden" in names or names.get("aria-hidden") == "true"
        element = Element(tag, self.open, self.open.skipped or hidden or tag in SKIPPED - WRAPPERS, kind=(tag, names.get("class")))
        if tag == "header" and (self.times_open["article"] or self.times_open["main"]):  # It may hold the article's title.
            doubtful = names.get("role") in ROLES
        else:
            doubtful = tag in WRAPPERS or self._unwanted(tag, names)
        element.doubtful = doubtful and not element.skipped
        element.added = element.doubtful and self._is_added(tag, names)
        self.open.content.append(element)
        if tag not in VOID:
            self.open = element
            self.times_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, {"article", "main"} - {tag} if tag not in BLOCKS else set())

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.open.content.append(data)

    def _end(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag``, unless an element of ``within`` is open inside it."""
        if not self.times_open[tag]:
            return
        at = self.open
        while at.tag != tag:
            if at.tag in within:
                return
            at = at.parent
        while self.open is not at.parent:
            self.times_open[self.open.tag] -= 1
            self.open = self.open.parent

    @classmethod
    def _unwanted(cls, tag: str, attrs: dict) -> bool:
        if cls._is_added(tag, attrs):
            return True
        return tag not in ("article", "main") and (attrs.get("role") in ROLES or bool(LAYOUT.search(_names(attrs))))

    @staticmethod
    def _is_added(tag: str, attrs: dict) -> bool:
        if tag in ("article", "main"):
            return "comment" in (attrs.get("class") or "").lower()
        return bool(ADDED.search(_names(attrs)))


def _names(attrs: dict) -> str:
    return f"{attrs.get('class') or ''} {attrs.get('id') or ''}"


def _blocks(element: Element, out: list[tuple[str, Element]]) -> None:
    """The texts of an element's blocks in page order, each with the element that holds it."""
    run: list[str] = []

    def close(owner: Element) -> None:
        if text := SPACE.sub(" ", "".join(run)).strip():
            out.append((text, owner))
        run.clear()

    stack = [(element, iter(element.content))]
    owner = [element]
    while stack:
        at, rest = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if at.tag in BLOCKS:
                close(owner[-1])
                if len(owner) > 1:
                    owner.pop()
        elif isinstance(child, str):
            run.append(child)
        elif not child.skipped:
            if child.tag in BLOCKS:
                close(owner[-1])
                if child.tag not in VOID:
                    owner.append(child)
            stack.append((child, iter(child.content))) if child.tag not in VOID else None


def _measure(root: Element) -> list[Element]:
    """All elements that count, children first, with their characters in all and in links."""
    order, stack = [], [root]
    while stack:
        at = stack.pop()
        order.append(at)
        stack += [c for c in at.content if isinstance(c, Element) and not c.skipped]
    order.reverse()
    for at in order:
        inner = [c for c in at.content if isinstance(c, Element) and not c.skipped]
        at.chars = sum(len(c) for c in at.content if isinstance(c, str)) + sum(c.chars for c in inner)
        at.link_chars = at.chars if at.tag == "a" else sum(c.link_chars for c in inner)
    return order


def _given(text: str) -> float:
    """The points of a paragraph."""
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _settle(root: Element, paragraphs: list[tuple[str, Element]]) -> None:
    """Skip the doubtful elements, but not those around the article."""
    given: dict[int, float] = {}
    for text, owner in paragraphs:
        given[id(owner)] = given.get(id(owner), 0.0) + _given(text)
    while True:
        # By outermost doubtful element (None: outside of all), the points and whether an article or main element is there.
        points: dict[int | None, float] = {None: 0.0}
        marked, found = set(), {}
        stack = [(root, None, False)]
        while stack:
            at, outermost, has_mark = stack.pop()
            outermost = at if outermost is None and at.doubtful else outermost
            has_mark = has_mark or at.tag in ("article", "main") and not at.doubtful
            if id(at) in given:
                key = None if outermost is None else id(outermost)
                found[key] = outermost
                points[key] = points.get(key, 0.0) + given[id(at)]
                if has_mark:
                    marked.add(key)
            stack += [(c, outermost, has_mark) for c in at.content if isinstance(c, Element) and not c.skipped]
        outside = points.pop(None)
        if outside:
            points = {key: p for key, p in points.items() if not found[key].added and (key in marked or None not in marked)}
        most = max(points, key=lambda key: (not outside and key in marked, points[key]), default=None)
        lead = 1 if most in marked and None not in marked else WRAPPER_LEAD
        if most is None or points[most] <= lead * outside:
            break
        found[most].doubtful = False
    stack = [root]
    while stack:
        at = stack.pop()
        at.skipped = at.skipped or at.doubtful
        stack += [c for c in at.content if isinstance(c, Element) and not at.skipped]


def _merit(element: Element) -> float:
    return element.points * (1 - element.link_chars / max(element.chars, 1))


def main_text(html: str | None) -> str:
    """The article's blocks, one per line ('' if there are none)."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    paragraphs: list[tuple[str, Element]] = []
    _blocks(tree.root, paragraphs)
    _settle(tree.root, paragraphs)
    elements = _measure(tree.root)
    paragraphs.clear()
    _blocks(tree.root, paragraphs)
    if not paragraphs:
        return ""
    for text, owner in paragraphs:
        given = _given(text)
        # A paragraph's own element is no container.
        at, share = (owner.parent if owner.tag in ("p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td") and owner.parent else owner), 1.0
        while at is not None and share > 0.1:
            at.points += given * share
            at, share = at.parent, share / 2
    best = max(reversed(elements), key=_merit)
    # The article's element holds its parts, however few points they leave it.
    at = best
    while at.parent is not None and at.tag not in ("article", "main"):
        at = at.parent
    best = at if at.tag in ("article", "main") else best
    chosen = [best]
    if best.parent is not None and best.tag not in ("article", "main"):
        chosen = [
            c for c in best.parent.content
            if c is best or isinstance(c, Element) and not c.skipped and _belongs(c, best)
        ]
    lines: list[tuple[str, Element]] = []
    for element in chosen:
        _blocks(element, lines)
    return "\n".join(text for text, _ in lines)


def _belongs(sibling: Element, best: Element) -> bool:
    links = sibling.link_chars / max(sibling.chars, 1)
    if sibling.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        return sibling.chars > 0 and links < 0.25
    if sibling.kind == best.kind:  # Another part of the article, however short.
        return sibling.chars > 0 and links < 0.25
    return _merit(sibling) >= SIBLING_SHARE * _merit(best) and links < 0.5


def extract_text(html: Column | str) -> Column:
    """The main text of whole pages ('' for null, empty and text-free pages)."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extracted(html)
