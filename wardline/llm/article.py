"""Main text of HTML pages by composite text density.

Every element gets a density: its characters outside links, per tag. The container
whose children's densities sum highest is the core of the article and is kept whole.
The lowest density on the way from it up to the body is the threshold that elements
beside that way must reach to be kept too; a heading also stays when something that it
heads does. Where all text is links, no density tells and every element is kept.

What no density can tell apart from prose (adverts, forms, notices, reader comments and
the like) is marked by its tag, role, class or id and takes no part.

Null, empty and text-free pages give an empty text. Broken markup is read as browsers
do: unclosed elements end with their parents, stray end tags are ignored, and so is a
tag that the page ends in. If a quote is never closed, tags end at their first ``>``
from there on. The time grows in proportion to the page, whatever its markup.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.columns import with_batches

OPENING = re.compile(r"<(?=[!?/a-zA-Z])")
NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
# The rest of a tag: quoted values may hold a ">".
REST = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"\s(?:hidden|aria-hidden\s*=\s*[\"']?true)\b", re.IGNORECASE)

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
         "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
         "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
         "thead", "tr", "ul"}
CELL = {"td", "th"}
# An element of the first kind ends an open one of the second kind, unless a third kind is in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "head", "object", "fieldset"}
HINTS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
         "banner", "comment", "comments", "disqus", "replies", "respond", "discussion", "sidebar", "menu", "nav",
         "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "footer", "cookie", "cookies",
         "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal", "overlay", "newsletter",
         "subscribe", "signup", "login", "share", "sharing", "social", "related", "recommended", "widget", "toolbar",
         "complementary", "contentinfo", "search"}
ARTICLE = {"article", "main"}
CONTAINERS = {"article", "body", "center", "div", "main", "section", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _is_boilerplate(tag: str, attributes: str, within_article: bool) -> bool:
    if tag in BOILERPLATE or tag == "header" and not within_article:
        return True
    if tag in ("body", "html", *ARTICLE) and "comment" not in attributes.lower():
        return False
    names = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(m).lower())}
    return bool(names & HINTS) or "header" in names and not within_article or bool(HIDDEN.search(attributes))


class _Page:
    """Elements in page order (parents before children) and the pieces of text between tags."""

    def __init__(self, html: str):
        self.tag, self.parent, self.dropped = ["body"], [0], [False]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        self.stack = [0]
        self.open: dict[str, list[int]] = {}  # by tag, and "" for all blocks: depths of the open elements
        self.quotes_close = True
        at = 0
        while at < len(html):
            m = OPENING.search(html, at)
            self._text(html[at:m.start() if m else len(html)])
            at = self._markup(html, m.end()) if m else len(html)

    def _markup(self, html: str, at: int) -> int:
        """Read what follows a "<" and return where it ends."""
        if html.startswith("!--", at):
            end = html.find("-->", at + 3)
            return end + 3 if end >= 0 else len(html)
        name = NAME.match(html, at)
        rest = REST.match(html, name.end()) if name and self.quotes_close else None
        if name and not rest:
            self.quotes_close = False
        end = rest.end() if rest else html.find(">", at) + 1
        if not end or not name:
            return end or len(html)
        tag = name[1].lower()
        if html[at] == "/":
            self._close(tag)
        elif tag in RAW:
            closing = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.IGNORECASE).search(html, end)
            return closing.end() if closing else len(html)
        else:
            self._start(tag, html[name.end():end - 1])
        return end

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.stack[-1], self.block, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK:
            self.block += 1
            self._end({"p"}, {"table", "td", "th"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in EMPTY or tag in CELL:
            self._text(" ")
        if tag in EMPTY or tag in ("html", "body"):
            return
        top = self.stack[-1]
        within_article = any(self.open.get(a) for a in ARTICLE)
        self.tag.append(tag)
        self.parent.append(top)
        self.dropped.append(self.dropped[top] or _is_boilerplate(tag, attributes, within_article))
        if not attributes.endswith("/") or tag in BLOCK:
            for kind in (tag, "") if tag in BLOCK else (tag,):
                self.open.setdefault(kind, []).append(len(self.stack))
            self.stack.append(len(self.tag) - 1)

    def _depth(self, tags: set[str]) -> int:
        """Depth of the innermost open element among ``tags``; 0 without any."""
        return max((self.open[t][-1] for t in tags if self.open.get(t)), default=0)

    def _leave(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag = self.tag[self.stack.pop()]
            self.open[tag].pop()
            if tag in BLOCK:
                self.open[""].pop()

    def _end(self, tags: set[str], barrier: set[str]) -> None:
        depth = self._depth(tags)
        if depth > self._depth(barrier - tags):
            self._leave(depth)

    def _close(self, tag: str) -> None:
        if tag in BLOCK:
            self.block += 1
        depth = self._depth({tag})
        if depth and (tag in BLOCK or tag in CELL or depth > self._depth({""})):
            self._leave(depth)


def _densities(page: _Page) -> tuple[list[float], list[int]]:
    """Per element its characters outside links by its number of tags, and those directly in it."""
    n = len(page.tag)
    own, tags = [0] * n, [1] * n
    for element, _, text in page.pieces:
        own[element] += len(text.strip())
    linked = [False] * n
    for i in range(1, n):
        linked[i] = page.tag[i] == "a" or linked[page.parent[i]]
    own = [0 if link else c for c, link in zip(own, linked)]
    chars = own.copy()
    for i in range(n - 1, 0, -1):
        chars[page.parent[i]] += chars[i]
        tags[page.parent[i]] += tags[i]
    return [c / t for c, t in zip(chars, tags)], own


def _kept(page: _Page) -> list[bool]:
    """Which elements belong to the article."""
    density, own = _densities(page)
    total = [float(c) for c in own]
    for i in range(1, len(total)):
        if not page.dropped[i]:
            total[page.parent[i]] += density[i]
    core = max((i for i in range(len(total)) if page.tag[i] in CONTAINERS and not page.dropped[i]),
               key=lambda i: (total[i], i if total[i] else -i))
    path = {core}
    up = core
    while up:
        up = page.parent[up]
        path.add(up)
    threshold = min(density[i] for i in path)
    # Elements beside the way to the core, last first, so that a heading knows what it heads.
    chosen, heads = {}, {}
    for i in range(len(total) - 1, 0, -1):
        up = page.parent[i]
        if up in path and not page.dropped[i]:
            dense = i in path or not total[core] or density[i] >= threshold > 0
            chosen[i] = dense or page.tag[i] in HEADINGS and heads.get(up, False)
            heads[up] = chosen[i] or page.tag[i] not in HEADINGS and heads.get(up, False)
    kept = [True] * len(total)
    for i in range(1, len(total)):
        up = page.parent[i]
        kept[i] = kept[up] and not page.dropped[i] and (up == core or up not in path or chosen[i])
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines."""
    page = _Page(html or "")
    kept = _kept(page)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text."""
    return with_batches(pages, {into: "string"}, lambda: lambda batch: [
        pa.array([main_text(page.as_py()) for page in batch.column(html)], pa.string())])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).selectExpr("page_id", "url", "text", "char_length(text) AS n_chars")
