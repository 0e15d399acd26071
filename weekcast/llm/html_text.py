"""Main text of web pages: boosted trees over DOM nodes, decoded from the root down.

Every block element gets a probability of belonging to the article, from its tag and
attribute words, the text and link density below it, its depth and its siblings. The best
choice for the whole page is then found in one pass over the tree, under the rule that
nothing is kept below an element that goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.boosting import Forest, fit_forest

#: Elements whose contents are never text of the page.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select option textarea button datalist".split())

#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table caption tbody td tfoot th thead tr ul".split()
)

#: What an opening tag closes if it is open, up to the element that bounds the search.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}

ARTICLE_TAGS, OTHER_TAGS = frozenset({"article", "main"}), frozenset({"nav", "footer", "header", "aside", "form", "menu", "dialog", "search"})
ARTICLE_WORDS = frozenset("article content post entry story main body text blog news prose".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs header masthead footer foot sidebar side "
    "widget related recommended comment comments reply replies disqus discussion share social cookie consent notice popup modal newsletter subscribe signup "
    "login search pagination pager tags copyright legal toolbar".split()
)
_WORD = re.compile(r"[a-z]+")

#: Where markup starts; any other "<" is text.
_MARKUP = re.compile(r"<[a-zA-Z/!?]")


class Node:
    """A block element: its parent, its own words' marks, and what it holds in page order."""

    __slots__ = ("children", "chars", "link_chars", "marks", "parent", "parts", "stops", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, words: set[str]):
        self.tag, self.parent = tag, parent
        self.marks = (len(words & ARTICLE_WORDS), len(words & OTHER_WORDS))
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.chars = self.link_chars = self.stops = self.tags = 0


class _Tree(HTMLParser):
    """Builds the tree of block elements, closing what the page left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None, set())
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.hidden: list[str] = []
        self.links = 0

    def _close(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, _ in self.open[at:])
        del self.open[at:]

    def _close_last(self, tags, bounds) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                return self._close(at)
            if self.open[at][0] in bounds:
                return None
        return None

    def handle_starttag(self, tag: str, attrs) -> None:
        if self.hidden:
            if tag == "body":
                self.hidden.clear()  # a head that was left open
            else:
                return self.hidden.append(tag) if tag == self.hidden[0] else None
        if tag in HIDDEN:
            return self.hidden.append(tag)
        node = self.open[-1][1]
        node.tags += 1
        if tag in EMPTY:
            return node.parts.append("\n" if tag == "br" else " ") if tag in ("br", "hr") else None
        if tag in ("html", "body"):
            return None
        if tag in CLOSES:
            self._close_last(*CLOSES[tag])
        if tag in BLOCKS:
            self._close_last({"p"}, BLOCKS - {"p"})
            parent = self.open[-1][1]
            words = {word for name, value in attrs if name in ("class", "id", "role") and value for word in _WORD.findall(value.lower())}
            node = Node(tag, parent, words)
            parent.children.append(node)
            parent.parts.append(node)
        else:
            node = self.open[-1][1]
        self.links += tag == "a"
        self.open.append((tag, node))
        return None

    def handle_startendtag(self, tag: str, attrs) -> None:
        if tag not in ("svg", "math"):  # only these end with their own tag; others stay open in spite of the slash
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if tag not in ("html", "body"):
            self._close_last({tag}, () if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.open[-1][1]
        node.parts.append(data)
        size = len(data.strip())
        node.chars += size
        node.link_chars += size * (self.links > 0)
        node.stops += data.count(". ") + data.count(", ") + data.rstrip().endswith(".")


def parse(html: str | None) -> list[Node]:
    """Block elements of a page in page order, the root first."""
    tree = _Tree()
    html = html or ""
    for last in list(_MARKUP.finditer(html, html.rfind(">") + 1))[-1:]:
        html = html[: last.start()]  # a tag that the page breaks off in
    tree.feed(html)
    tree.close()
    nodes, stack = [], [tree.root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(reversed(node.children))
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row of features for each node of one page."""
    place = {id(node): i for i, node in enumerate(nodes)}
    above = [0] * len(nodes)
    signs, inherited, alike = [], [(0, 0, 0, 0, 0)] * len(nodes), [1] * len(nodes)
    for i, node in enumerate(nodes):
        tag, (good, bad) = node.tag, node.marks
        inside = (tag in ARTICLE_TAGS, tag in OTHER_TAGS, good > 0, bad > 0)
        a, b, c, d, depth = inherited[i]
        signs.append((*inside, tag in ("p", "blockquote", "pre"), tag[0] == "h" and tag[1:].isdigit(), tag in ("ul", "ol", "li", "dl")))
        if node.children:
            passed = (a + inside[0], b + inside[1], c + inside[2], d + inside[3], depth + 1)
            tags = Counter(child.tag for child in node.children)
            for child in node.children:
                k = place[id(child)]
                above[k], inherited[k], alike[k] = i, passed, tags[child.tag]
    own = np.array([(n.chars, n.link_chars, n.stops, n.tags + 1) for n in nodes], float)
    below = own.copy()
    for i in range(len(nodes) - 1, 0, -1):
        below[above[i]] += below[i]
    chars, links, stops, tags = below.T
    siblings = np.array([max(1, len(node.children)) for node in nodes], float)[above]
    some = np.maximum(1, chars)
    measures = (
        np.log1p(own[:, 0]), np.log1p(chars), links / some, np.log1p(chars / tags), 100 * stops / some, chars / some[0], np.log1p(siblings),
        np.array(alike) / siblings, np.arange(len(nodes)) / len(nodes), np.log1p(chars[above] / siblings),
    )
    return np.concatenate([np.array(signs, float), np.array(inherited, float), np.stack(measures, 1)], 1)


def decode(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the likeliest choice in which nothing is kept below a node that goes."""
    place = {id(node): i for i, node in enumerate(nodes)}
    gain = log_odds.copy()  # of keeping a node with the best choice below it, over dropping all of it
    gain[0] = 0
    for i in range(len(nodes) - 1, 0, -1):
        gain[place[id(nodes[i].parent)]] += max(0.0, gain[i])
    keep = np.ones(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        keep[i] = keep[place[id(node.parent)]] and gain[i] > 0
    return keep


def block_texts(nodes: list[Node], keep: np.ndarray) -> Iterator[str]:
    """Texts of the kept nodes in page order; an element inside another one cuts its text in two."""
    kept = {id(node) for node, ok in zip(nodes, keep, strict=True) if ok}
    stack, held = [iter(nodes[0].parts)], [[]]
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            held[-1].append(part)
            continue
        if text := " ".join("".join(held[-1]).split()):
            yield text
        held[-1] = []
        if part is None:
            stack.pop()
            held.pop()
        elif id(part) in kept:
            stack.append(iter(part.parts))
            held.append([])


def example_pages(pages: int, seed: int = 37) -> Iterator[tuple[str, list[bool]]]:
    """Invented pages to learn from, each with the part that each of its block elements plays (root first).

    They mix element names, attribute words, nesting and lengths, so that no single sign decides.
    """
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]

    def prose(least: int, most: int) -> str:
        words = ["".join(rng.choice(list("aeioubcdlmnrst"), rng.integers(2, 9))) for _ in range(rng.integers(least, most))]
        return " ".join(word + (pick(". ", ", ").strip() if rng.random() < 0.12 else "") for word in words).capitalize() + "."

    for _ in range(pages):
        marks = [True]

        def block(tag: str, inner, good: bool, words: str = "") -> str:
            marks.append(good)
            return f"<{tag}{f' class="{words}"' if words else ''}>{inner() if callable(inner) else inner}</{tag}>"

        def links(good: bool = False) -> str:
            return block("ul", lambda: "".join(block("li", f'<a href="#">{prose(1, 4)}</a>', good) for _ in range(rng.integers(2, 9))), good)

        def other() -> str:
            kind = pick("nav", "header", "footer", "aside", "ad", "ad", "comments", "form", "notice", "related", "share")
            named = kind in OTHER_TAGS
            tag = kind if named and rng.random() < 0.8 else pick("div", "section", "div")
            words = "" if tag == kind else {"aside": "sidebar", "form": "newsletter", "notice": pick("cookie", "notice")}.get(kind, kind)
            inner = pick(links, lambda: prose(2, 25), lambda: block("p", prose(2, 40), False), lambda: block("p", prose(5, 60), False) + block("p", prose(5, 60), False))
            return block(tag, inner, False, words)

        def article() -> str:
            out = [block(pick("h1", "h1", "h2"), prose(2, 14), True)] if rng.random() < 0.9 else []
            for _ in range(1 + rng.geometric(0.15)):
                roll = rng.random()
                if roll < 0.84:
                    out.append(block("p", prose(1, pick(4, 30, 90)), True))
                elif roll < 0.9:
                    out.append(block(pick("h2", "h3"), prose(1, 8), True))
                elif roll < 0.94:
                    out.append(block("ul", lambda: "".join(block("li", prose(2, 20), True) for _ in range(rng.integers(1, 6))), True))
                elif roll < 0.97:
                    out.append(block("blockquote", prose(5, 40), True))
                else:
                    out.append(other())
            return "".join(out)

        before, after = rng.integers(0, 4), rng.integers(0, 4)
        tag = pick("article", "article", "main", "div", "section")
        words = pick("", "content", "post") if tag in ARTICLE_TAGS else pick("content", "post", "entry", "story", "article")
        whole = "".join(other() for _ in range(before)) + block(tag, article, True, words) + "".join(other() for _ in range(after))
        yield f"<html><body>{whole}</body></html>", marks


@lru_cache(maxsize=1)
def fit_extractor(pages: int = 500, seed: int = 37) -> Forest:
    """Trees fitted to :func:`example_pages`."""
    x, y = [], []
    for html, marks in example_pages(pages, seed):
        nodes = parse(html)
        x.append(node_features(nodes)[1:])
        y.append(marks[1:])
    return fit_forest(np.concatenate(x), np.concatenate(y).astype(float))


def extract_text(pages: DataFrame, forest: Forest, portion: int = 256) -> DataFrame:
    """Add ``main_text`` to pages with ``html``: the article's blocks, each on a line; empty for a null page or none found."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(column), portion):
            trees = [parse(html) for html in column.slice(at, portion).to_pylist()]
            odds = forest.log_odds(np.concatenate([node_features(nodes) for nodes in trees]))
            parts = np.split(odds, np.cumsum([len(nodes) for nodes in trees])[:-1])
            out += ["\n".join(block_texts(nodes, decode(nodes, own))) for nodes, own in zip(trees, parts, strict=True)]
        return pa.array(out, pa.string())

    return pages.withColumn("main_text", extract("html"))
