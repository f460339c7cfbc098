"""The main text of web pages, by boosted trees over the elements of a page.

Each block element is described by its tag, the words in its class and id, its depth
and siblings, and how much text and link text its subtree holds. The trees give the
odds that it holds main text. A kept element needs a kept parent, and the most likely
choice under that rule is made for the whole page at once. The trees learn from
example pages that are put together here from common layouts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratemart.llm.boosted_trees import BoostedTrees, fit_trees
from ratemart.llm.common import slices

SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: Tags that may be left out and never hold text apart from the page's.
FRAME = {"html", "head", "body"}
#: Elements that end an open one of the same group.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
TAGS = ["article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "ul", "ol", "li", "table", "tr", "td", "blockquote", "pre", "figure", "nav", "header", "footer", "aside", "form", "body"]
#: Words in class, id and role, by what they usually mean.
MEANINGS = [
    {"article", "content", "main", "post", "entry", "story", "text", "body", "prose", "maincontent", "articlebody"},
    {"nav", "navigation", "menu", "navbar", "breadcrumb", "breadcrumbs", "pagination", "toc", "tabs"},
    {"header", "masthead", "topbar", "logo", "branding", "banner"},
    {"footer", "copyright", "legal", "colophon", "bottom"},
    {"sidebar", "aside", "widget", "related", "recommended", "complementary", "more", "rail", "tags"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "adsense", "banner"},
    {"comment", "comments", "disqus", "reply", "replies", "respond", "discussion", "reader"},
    {"cookie", "cookies", "consent", "notice", "popup", "modal", "overlay", "alert", "gdpr", "message", "warning"},
    {"form", "subscribe", "newsletter", "search", "login", "signup", "share", "social", "sharing", "contact"},
]
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """Block elements of a page in order, each with its parent, and the pieces of text between their borders.

    A silent element without an end tag ends with its parent.
    """

    #: Only these hold plain text up to their end tag, so that others can end without one.
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.attributes = [-1], ["body"], [""]
        self.pieces: list[tuple[int, str, bool]] = []
        self.open = [("body", 0)]
        self.silent, self.links = "", 0
        self.inner: list[str] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent and not self._ends_silent(tag):
            if tag not in VOID and tag != self.silent or tag in ("svg", "object", "template"):
                self.inner.append(tag)
            return
        if tag in SILENT:
            self.silent, self.inner = tag, []
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.pieces.append((self.open[-1][1], " ", False))
        if tag in VOID or tag in FRAME:
            return
        self._end_implied(tag)
        self.links = 0
        self.parent.append(self.open[-1][1])
        self.tags.append(tag)
        self.attributes.append(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "data-kind")))
        self.open.append((tag, len(self.tags) - 1))

    def _ends_silent(self, tag: str) -> bool:
        """Whether a start tag ends the silent element: it cannot stand there, or it ends the parent."""
        blocks = any(x in TAGS or x in ("foreignobject", "dl") for x in self.inner)
        parent = self.open[-1][0]
        ends = tag == "body" or not blocks and (
            (self.silent in ("select", "svg", "title") and tag in TAGS)
            or (parent == "p" and tag in TAGS and self.silent != "template")
            or any(tag in g and parent in g for g in SIBLINGS)
        )
        if ends:
            self.silent = ""
        return ends

    def _end_implied(self, tag: str) -> None:
        if self.open[-1][0] == "p":
            self.open.pop()
        group = next((g for g in SIBLINGS if tag in g), None)
        if group and self.open[-1][0] in group:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.inner:
                del self.inner[len(self.inner) - 1 - self.inner[::-1].index(tag) :]
                return
            own = tag == self.silent
            if not own and tag not in FRAME and all(tag != t for t, _ in self.open[1:]):
                return
            self.silent = ""
            if own:
                return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.pieces.append((self.open[-1][1], " ", False))
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append((self.open[-1][1], data, self.links > 0))


def describe(page: Page) -> np.ndarray:
    """A row of features for every block element."""
    n = len(page.tags)
    parent = page.parent
    text, linked, blocks, sentences, depth, place, children = ([0] * n for _ in range(7))
    for node, data, link in page.pieces:
        size = len(data.strip())
        text[node] += size
        linked[node] += size * link
        sentences[node] += data.count(". ") + data.count(", ")
    own = text[:]
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
        place[i] = children[parent[i]]
        children[parent[i]] += 1
    for i in range(n - 1, 0, -1):
        for sums in (text, linked, sentences):
            sums[parent[i]] += sums[i]
        blocks[parent[i]] += blocks[i] + 1
    rows = np.zeros((n, 12 + len(TAGS) + 2 * len(MEANINGS)), np.float32)
    known: dict[str, list[int]] = {}
    meant = np.zeros((n, len(MEANINGS)), np.float32)
    around = np.zeros((n, len(MEANINGS)), np.float32)
    for i in range(n):
        up = parent[i]
        rows[i, :12] = (
            np.log1p(text[i]), np.log1p(own[i]), linked[i] / (text[i] + 1), sentences[i] / (text[i] / 100 + 1), text[i] / (blocks[i] + 1),
            depth[i], place[i], children[up] if i else 0, children[i], text[i] / (text[0] + 1), text[i] / (text[up] + 1) if i else 1, blocks[i],
        )
        if page.tags[i] in TAGS:
            rows[i, 12 + TAGS.index(page.tags[i])] = 1
        words = page.attributes[i] + " " + page.tags[i]
        if words not in known:
            found = {w.lower() for w in WORD.findall(words)}
            known[words] = [k for k, m in enumerate(MEANINGS) if found & m]
        meant[i, known[words]] = 1
        if i:
            around[i] = np.maximum(around[up], meant[up])
    rows[:, -2 * len(MEANINGS) :] = np.column_stack([meant, around])
    return rows


def kept_elements(parent: list[int], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice in which every kept element has a kept parent."""
    odds = np.clip(log_odds, -6, 6).tolist()
    keep, drop = odds[:], [-x for x in odds]
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    out = [True] * len(parent)
    for i in range(1, len(parent)):
        out[i] = out[parent[i]] and keep[i] > drop[i]
    return out


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page with white space as single spaces; empty for a null or empty page."""
    parsed = [Page(html or "") for html in pages]
    sizes = np.cumsum([len(p.tags) for p in parsed])[:-1]
    out = []
    for page, odds in zip(parsed, np.split(model.log_odds(np.concatenate([describe(p) for p in parsed])), sizes), strict=True):
        keep = kept_elements(page.parent, odds)
        out.append(" ".join("".join(data if keep[node] else " " for node, data, _ in page.pieces).split()))
    return out


def example_page(random: Random) -> str:
    """A made-up page of a common layout; elements of its main part carry the word ``wanted``."""

    def words(low: int, high: int) -> str:
        return " ".join("w" * random.randint(2, 9) + random.choice(["", "", "", "", "", ",", "."]) for _ in range(random.randint(low, high)))

    def element(tag: str, inner: str, names: list[str], wanted: bool = False) -> str:
        name = random.choice([*names, ""]) if names else ""
        kind = ' data-kind="wanted"' if wanted else ""
        return f'<{tag} {random.choice(["class", "id"])}="{name}"{kind}>{inner}</{tag}>'

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def junk() -> str:
        pick = random.randrange(9)
        if pick == 0:
            return element(random.choice(["nav", "div"]), links(random.randint(3, 12)), ["menu", "nav", "navbar main"] )
        if pick == 1:
            return element("div", words(4, 40), ["ad", "ads top", "advert", "sponsored"]).replace('=""', '="ad"')
        if pick == 2:
            return element("aside", f"<h3>{words(1, 4)}</h3>" + random.choice([links(5), f"<p>{words(10, 60)}</p>"]), ["sidebar", "widget", "related"])
        if pick == 3:
            return element("form", f"<p>{words(3, 20)}</p><label>{words(1, 3)}</label><input><button>ok</button>", ["subscribe", "search", "login"])
        if pick == 4:
            inner = "".join(element("div", f"<p>{words(1, 2)}</p><p>{words(5, 80)}</p>", ["comment", "reply"]) for _ in range(random.randint(1, 6)))
            return element(random.choice(["section", "div"]), f"<h3>{words(1, 3)}</h3>{inner}", ["comments", "comment-list", "disqus"]).replace('=""', '="comments"', 1)
        if pick == 5:
            return element("div", f"<p>{words(8, 40)}</p>", ["cookie-notice", "consent", "popup", "notice"]).replace('=""', '="notice"')
        if pick == 6:
            return element("div", links(random.randint(3, 6)), ["share", "social", "related", "tags"])
        if pick == 7:
            return element("div", random.choice([links(6), f"<p>{words(10, 60)}</p>"]), ["sidebar", "widget", "rail"]).replace('=""', '="sidebar"')
        return element("header", f"<h2>{words(1, 5)}</h2>" + links(random.randint(0, 5)), ["header", "masthead"])

    def body() -> str:
        parts = [f'<h1 data-kind="wanted">{words(2, 12)}</h1>']
        for _ in range(random.choice([1, 1, 1, 2, 2, 3, 5, 8, 12])):
            tag = random.choice(["p"] * 12 + ["h2", "blockquote", "pre", "li"])
            inner = words(*random.choice([(1, 4), (3, 15), (10, 60), (10, 200)])) if random.random() < 0.85 else f'{words(3, 30)} <a href="#">{words(1, 4)}</a> {words(1, 30)}'
            part = f'<{tag} data-kind="wanted">{inner}</{tag}>'
            parts.append(f'<ul data-kind="wanted">{part}</ul>' if tag == "li" else part)
        for _ in range(random.choice([0, 0, 1, 2])):
            parts.insert(random.randint(1, len(parts)), junk())
        return "".join(parts)

    main = element(random.choice(["article", "article", "main", "div", "section"]), body(), ["content", "post", "entry-content", "main", "article-body", "story text"], True)
    if random.random() < 0.3:
        main = element(random.choice(["main", "div"]), main + "".join(junk() for _ in range(random.randint(0, 2))), ["container", "main", "wrapper", "row"], True)
    if random.random() < 0.1:
        main = body()
    before, after = ("".join(junk() for _ in range(random.choice([0, 0, 1, 2, 3, 4]))) for _ in range(2))
    footer = element("footer", random.choice([words(3, 40), f"<p>{words(3, 40)}</p>" + links(4)]), ["footer", "legal"]) if random.random() < 0.8 else ""
    page = before + main + after + footer
    return f'<html><body>{f"""<div class="wrap" data-kind="wanted">{page}</div>""" if random.random() < 0.3 else page}</body></html>'


def train_page_model(pages: int = 1500, seed: int = 7) -> BoostedTrees:
    """Fit the trees on ``pages`` example pages."""
    random, rows, wanted = Random(seed), [], []
    for _ in range(pages):
        page = Page(example_page(random))
        own = ["wanted" in a for a in page.attributes]
        page.attributes = [a.replace("wanted", "") for a in page.attributes]
        rows.append(describe(page)[1:])
        wanted += own[1:]
    return fit_trees(np.concatenate(rows), np.array(wanted, np.float64))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length in code points, for every page.

    A null or empty page has an empty text. Ids and addresses pass through as they
    are, null or repeated; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = main_texts(part.column("html").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as bigint) as page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
