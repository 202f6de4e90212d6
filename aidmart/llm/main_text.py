"""The main text of web pages: flat text blocks, judged by a decision tree.

A page becomes a list of text blocks, without any tree of elements. A block is described by its number of
words and the share of them in links, by those of the blocks before and after it, by what kind of element
it is, and by whether the page marks the place as an article or as something beside it. The tree is trained
on a small table of labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aidmart.llm.labelled_pages import LABELLED_PAGES
from aidmart.llm.words import by_bytes

# A tag; quotes hold a ">" only where they follow a "=".
_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|[!?/][^>]*+>)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LETTERS = re.compile("[a-z]+")

# Elements whose content is no text of the page.
UNSEEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "object", "svg", "math", "noframes", "noembed", "xmp"}
# Elements that start and end a block; of these, HOLDERS have blocks inside them.
HOLDERS = {
    "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "dialog", "menu", "ul", "ol", "dl", "table",
    "fieldset", "figure", "blockquote", "details", "button", "select", "center", "hgroup", "search",
}
SINGLES = {
    "p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "pre", "address",
    "figcaption", "summary", "legend", "label", "option", "optgroup", "hr", "body", "html", "head",
}
CONTENT = {"article", "main"}
BESIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select", "fieldset", "search"}
# Words in the class, id or role of elements that stand beside the text.
BESIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice popup modal "
    "newsletter subscribe signup login search menu nav navigation navbar breadcrumb breadcrumbs pagination sidebar widget widgets related "
    "recommended trending share sharing social comment comments disqus reply replies respond footer copyright legal disclaimer toolbar".split()
)
COMMENT_NAMES = {"comment", "comments", "reply", "replies", "respond", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Where a block stands, from what the page marks.
IN_COMMENTS, ASIDE, UNMARKED, IN_CONTENT = range(4)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int
    kind: int


def _place(name: str, attributes: str, outer: int) -> int:
    """Where the content of an element stands; the innermost mark counts, but nothing leaves reader comments."""
    names = {w for found in _NAMES.findall(attributes) for w in _LETTERS.findall(found.lower())} if "=" in attributes else set()
    if outer == IN_COMMENTS or (names & COMMENT_NAMES and (name not in CONTENT or "comment" in names)):
        return IN_COMMENTS
    if name in CONTENT:
        return IN_CONTENT
    if name in BESIDE or names & BESIDE_NAMES or (name == "header" and outer != IN_CONTENT):
        return ASIDE
    return outer


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space as single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    holders: list[tuple[str, int]] = []
    open_holders: Counter[str] = Counter()
    place = single = UNMARKED
    in_link, kind, at = False, 0, 0
    last = html.rfind(">") + 1

    def add(raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            links.append(text)

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), len(" ".join(links).split()), single, kind))
        parts.clear()
        links.clear()

    while tag := _TAG.search(html, at, last):
        add(html[at : tag.start()])
        at = tag.end()
        comment, closing, name, attributes = tag.groups()
        if comment:
            at = html.find("-->", tag.start() + 2) + 3
            if at < 3:
                at = len(html)
            continue
        if not name:
            continue
        name = name.lower()
        if name in UNSEEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in HOLDERS:
            end_block()
            if not closing:
                holders.append((name, place))
                open_holders[name] += 1
                place = _place(name, attributes, place)
            elif open_holders[name]:
                while True:
                    inner, place = holders.pop()
                    open_holders[inner] -= 1
                    if inner == name:
                        break
            single, kind = place, 0
        elif name in SINGLES:
            end_block()
            named = not closing and name not in ("body", "html")
            single = _place(name, attributes, place) if named else place
            kind = 0 if closing else 2 if name in HEADINGS else 1 if name == "p" else 0
    rest = html[at:]
    cut = re.search("<[a-zA-Z/!?]", rest)
    add(rest[: cut.start()] if cut else rest)
    end_block()
    return blocks


def describe_blocks(blocks: list[Block]) -> np.ndarray:
    """Features of the blocks of one page: words and percent in links (own, before, after), place and kind."""
    own = np.array([(b.words, 100 * b.linked // b.words) for b in blocks]).reshape(-1, 2)
    none = np.zeros((1, 2), own.dtype)
    marks = np.array([(b.place, b.kind) for b in blocks]).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own])[: len(own)], np.vstack([own, none])[1:], marks])


class DecisionTree:
    """Binary decision tree: each split lowers the Gini impurity most, until leaves are pure or small."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, depth: int = 8, least: int = 2):
        self.nodes: list[tuple[int, float, int, int, bool]] = []
        self._grow(features, labels, depth, least)

    def _grow(self, features: np.ndarray, labels: np.ndarray, depth: int, least: int) -> int:
        here = len(self.nodes)
        self.nodes.append((0, np.inf, here, here, labels.mean() >= 0.5))
        best = (labels.mean() * (1 - labels.mean()) * len(labels) - 1e-9, 0, 0.0)
        for column in range(features.shape[1]) if depth else ():
            for cut in np.unique(features[:, column])[:-1]:
                low = features[:, column] <= cut
                sides = [labels[low], labels[~low]]
                if min(map(len, sides)) >= least:
                    best = min(best, (sum(s.mean() * (1 - s.mean()) * len(s) for s in sides), column, (cut + features[~low, column].min()) / 2))
        if best[2]:
            low = features[:, best[1]] <= best[2]
            left, right = (self._grow(features[side], labels[side], depth - 1, least) for side in (low, ~low))
            self.nodes[here] = (best[1], best[2], left, right, self.nodes[here][4])
        return here

    def predict(self, features: np.ndarray) -> np.ndarray:
        columns, cuts, lefts, rights, votes = map(np.array, zip(*self.nodes))
        node = np.zeros(len(features), np.int64)
        while True:
            low = features[np.arange(len(features)), columns[node]] <= cuts[node]
            onward = np.where(low, lefts[node], rights[node])
            if (onward == node).all():
                return votes[node]
            node = onward


def labelled_blocks(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of labelled pages."""

    def words(found: re.Match) -> str:
        filler = " ".join(["main" if found[1] == "+" else "side"] * int(found[2]))
        return f"<a>{filler}</a>" if found[3] else filler

    blocks = [text_blocks(re.sub(r"([+-])(\d+)(L?)", words, page)) for page in pages]
    return np.vstack([describe_blocks(b) for b in blocks]), np.array([b.text.startswith("main") for page in blocks for b in page])


def train_blocks(pages: list[str] = LABELLED_PAGES) -> DecisionTree:
    """The block classifier, from pages in the form of :data:`LABELLED_PAGES`."""
    return DecisionTree(*labelled_blocks(pages))


def extract_text(pages: DataFrame, tree: DecisionTree | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks that the tree takes for main text are joined by line breaks, in page order; nothing is cut. A
    page without HTML (NULL or empty) or without main text has an empty text. Other columns are ignored,
    repeated rows give a row each, and an empty table gives no rows.
    """
    tree = tree or train_blocks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            found = [text_blocks(html or "") for html in batch.column("html").to_pylist()]
            kept = iter(tree.predict(np.vstack([describe_blocks(b) for b in found])))
            texts = ["\n".join([b.text for b in blocks if next(kept)]) for blocks in found]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
