"""The main text of web pages: flat text blocks, judged by a decision tree.

A page is cut at its block elements into a flat row of text blocks. A decision
tree tells text from menus, notices and other surroundings by the words and the
link density of a block and of its neighbours (Kohlschütter et al., 2010), and
by whether its innermost telling element holds an article or surroundings. The
tree is fitted to a small labelled table, ``LABELLED_BLOCKS`` unless a caller
has better examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.shared import read_input

#: Comments, elements without readable text, tags, and declarations. No part reads past the next "<" to find
#: that a tag isn't closed, so the time for a page grows with its length alone.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:(script|style|noscript|template|textarea|title|iframe|svg|math|select|canvas|object)(?=[\s/>])[^>]*>"
    r".*?(?:</\1(?=[\s/>])[^>]*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<rest>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<[a-z/!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of these begins, as authors leave out their end tags.
ENDED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th tr", "th": "td th tr", "option": "option"}

ARTICLE, SURROUNDINGS = 1, -1
PLACES = {"article": ARTICLE, "main": ARTICLE} | dict.fromkeys(
    "nav aside footer form dialog menu button fieldset header".split(), SURROUNDINGS
)
#: Words in class names, ids and roles of elements that hold no part of the article.
SURROUNDING_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs captcha comment comments consent cookie "
    "cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pagination pager popup promo promoted related reply respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription tags toolbar topbar widget widgets contentinfo complementary".split()
)
HEADER_NAMES = frozenset("header page-header site-header top-header page_header site_header".split())
ARTICLE_NAMES = frozenset(
    "article article-body article-content body-text content entry entry-content main main-content post post-body "
    "post-content story story-body text".split()
)
#: With one of these before it, a name tells about the layout of a page and not about the element.
LAYOUT_WORDS = frozenset("has no not with without".split())
COMMENTS_HEADING = re.compile(r"(\d+ )?(reader )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?", re.IGNORECASE)


class LabelledBlock(NamedTuple):
    """Words and link density of a block and its neighbours, its place and whether it belongs to the main text."""

    words: int
    links: float
    words_before: int
    links_before: float
    words_after: int
    links_after: float
    place: int
    main: bool


#: Typical blocks, made up for this table.
LABELLED_BLOCKS = [
    # pages that mark their article: titles, long and short paragraphs, linked titles, lists of links
    *[LabelledBlock(*row, ARTICLE, True) for row in [
        (8, 0.0, 3, 1.0, 60, 0.0), (6, 0.0, 12, 0.0, 9, 0.0), (90, 0.0, 8, 0.0, 70, 0.05), (70, 0.05, 90, 0.0, 1, 0.0),
        (1, 0.0, 70, 0.05, 2, 0.0), (2, 0.0, 1, 0.0, 40, 0.0), (40, 0.3, 2, 0.0, 5, 0.0), (5, 0.0, 40, 0.3, 9, 0.2),
        (12, 0.4, 30, 0.0, 25, 0.0), (1, 0.0, 0, 0.0, 0, 0.0), (4, 0.0, 5, 1.0, 8, 0.0), (9, 1.0, 2, 1.0, 55, 0.0),
        (7, 1.0, 1, 1.0, 80, 0.02), (3, 0.0, 90, 0.0, 6, 0.3), (15, 0.5, 40, 0.0, 60, 0.0), (300, 0.01, 0, 0.0, 4, 0.5),
        (3, 0.0, 2, 0.0, 1, 0.0), (8, 0.0, 3, 0.0, 2, 0.0), (20, 0.1, 8, 0.0, 3, 0.0), (2, 0.0, 20, 0.1, 2, 1.0),
        (14, 0.0, 2, 0.0, 0, 0.0), (5, 0.0, 0, 0.0, 3, 0.0), (11, 0.2, 5, 0.0, 1, 1.0), (6, 0.0, 11, 0.2, 3, 0.7),
        (5, 1.0, 9, 0.0, 23, 0.0), (8, 1.0, 4, 1.0, 14, 0.1), (3, 1.0, 0, 0.0, 35, 0.0),
        (24, 0.0, 4, 1.0, 2, 0.0), (3, 0.0, 8, 1.0, 3, 0.0), (1, 0.0, 2, 1.0, 0, 0.0), (40, 0.1, 5, 1.0, 1, 0.0),
    ]],
    *[LabelledBlock(*row, ARTICLE, False) for row in [
        (3, 1.0, 60, 0.0, 4, 1.0), (4, 1.0, 3, 1.0, 2, 1.0), (2, 1.0, 4, 1.0, 5, 0.0), (1, 1.0, 1, 1.0, 1, 1.0),
        (6, 1.0, 70, 0.0, 7, 1.0), (7, 1.0, 6, 1.0, 3, 0.0), (2, 1.0, 50, 0.0, 0, 0.0), (5, 0.9, 5, 1.0, 6, 1.0),
    ]],
    # surroundings: menus, adverts, notices, forms, footers and comments of any length
    *[LabelledBlock(*row, SURROUNDINGS, False) for row in [
        (1, 1.0, 0, 0.0, 1, 1.0), (1, 1.0, 1, 1.0, 12, 0.0), (12, 0.0, 1, 1.0, 8, 0.0), (45, 0.0, 9, 0.0, 50, 0.0),
        (120, 0.0, 60, 0.0, 70, 0.0), (6, 0.2, 80, 0.0, 0, 0.0), (30, 0.1, 2, 1.0, 3, 1.0), (4, 0.0, 5, 0.0, 9, 0.0),
        (9, 0.0, 40, 0.0, 0, 0.0), (2, 0.5, 30, 0.0, 12, 0.0), (60, 0.0, 4, 0.0, 3, 0.0), (1, 0.0, 90, 0.0, 90, 0.0),
    ]],
    # pages without telling elements: paragraphs and what stands between them
    *[LabelledBlock(*row, 0, True) for row in [
        (60, 0.0, 7, 0.0, 50, 0.0), (50, 0.1, 60, 0.0, 4, 0.0), (4, 0.0, 50, 0.1, 45, 0.0), (45, 0.0, 4, 0.0, 3, 1.0),
        (7, 0.0, 2, 1.0, 60, 0.0), (25, 0.0, 30, 0.0, 28, 0.0), (30, 0.2, 8, 0.0, 25, 0.0), (200, 0.02, 0, 0.0, 0, 0.0),
        (2, 0.0, 45, 0.0, 30, 0.0), (18, 0.0, 45, 0.0, 6, 0.3), (17, 0.0, 9, 0.0, 2, 0.0), (35, 0.0, 1, 1.0, 5, 0.6), (9, 0.0, 40, 0.0, 33, 0.1),
    ]],
    *[LabelledBlock(*row, 0, False) for row in [
        (1, 1.0, 0, 0.0, 2, 1.0), (2, 1.0, 1, 1.0, 7, 0.0), (3, 1.0, 45, 0.0, 3, 1.0), (6, 0.5, 3, 1.0, 4, 0.5),
        (5, 0.0, 3, 1.0, 2, 1.0), (4, 0.0, 2, 1.0, 0, 0.0), (8, 0.0, 4, 1.0, 3, 0.0), (3, 0.0, 8, 0.0, 0, 0.0),
        (20, 0.8, 2, 1.0, 15, 0.7), (15, 0.7, 20, 0.8, 40, 0.0), (2, 0.0, 0, 0.0, 1, 1.0), (6, 1.0, 40, 0.0, 50, 0.0),
    ]],
]


class DecisionTree:
    """A binary classification tree: each split is the one that leaves the least Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> None:
        self.label, self.split = bool(labels.mean() >= 0.5) if len(labels) else False, None
        if depth == 0 or labels.all() or not labels.any():
            return
        best = 0.0
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                left = rows[:, feature] <= cut
                gain = _impurity(labels) - _impurity(labels[left]) - _impurity(labels[~left])
                if gain > best + 1e-12:
                    best, self.split = gain, (feature, cut)
        if self.split:
            left = rows[:, self.split[0]] <= self.split[1]
            self.low = DecisionTree(rows[left], labels[left], depth - 1)
            self.high = DecisionTree(rows[~left], labels[~left], depth - 1)

    def decide(self, row: Sequence[float]) -> bool:
        node = self
        while node.split:
            node = node.low if row[node.split[0]] <= node.split[1] else node.high
        return node.label


def _impurity(labels: np.ndarray) -> float:
    return len(labels) * labels.mean() * (1 - labels.mean())


def fit_tree(labelled: Sequence[LabelledBlock] = LABELLED_BLOCKS) -> DecisionTree:
    table = np.array(labelled, dtype=float)
    return DecisionTree(table[:, :-1], table[:, -1] == 1)


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: int


def _named_place(attributes: str) -> int:
    """What the class names, id and role of an element say about its place."""
    place = 0
    for value in NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            words = re.split(r"[-_]+", name)
            if LAYOUT_WORDS.isdisjoint(words) and (name in HEADER_NAMES or not SURROUNDING_NAMES.isdisjoint(words)):
                return SURROUNDINGS
            if name in ARTICLE_NAMES:
                place = ARTICLE
    return place


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with white space made single spaces."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    comments_depth: int | None = None  # of open elements where a heading has announced comments

    def place() -> int:
        return SURROUNDINGS if comments_depth is not None else opened[-1][1] if opened else 0

    def end_block(heading: bool = False) -> None:
        nonlocal comments_depth
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            if heading and comments_depth is None and COMMENTS_HEADING.fullmatch(text):
                comments_depth = len(opened)
            blocks.append(Block(text, words, min(len("".join(linked).split()) / words, 1.0), place()))
        pieces.clear()
        linked.clear()

    def close(name: str) -> None:
        nonlocal comments_depth
        while count[name]:
            last = opened.pop()[0]
            count[last] -= 1
            if last == name:
                break
        if comments_depth is not None and len(opened) < comments_depth - 1:
            comments_depth = None

    def read(text: str) -> None:
        if text:
            pieces.append(text)
            if count["a"]:
                linked.append(text)

    position, last = 0, html.rfind(">") + 1
    for tag in MARKUP.finditer(html, 0, last):
        read(html[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE and name in VOID:
            continue
        if name == "br":
            pieces.append(" ")
            linked.append(" ")
            continue
        if name not in INLINE:
            end_block(heading=bool(tag["end"]) and re.fullmatch("h[1-6]", name) is not None)
            if not tag["end"]:
                close("p")
        if tag["end"]:
            close(name)
        elif name not in VOID:
            if name in ENDED_BY_NEXT and opened and opened[-1][0] in ENDED_BY_NEXT[name].split():
                close(opened[-1][0])
            around = opened[-1][1] if opened else 0
            here = around
            if around != SURROUNDINGS and name not in ("html", "body"):
                here = _named_place(tag["rest"]) if "=" in tag["rest"] else 0
                # the header of an article holds its title
                here = here or (0 if name == "header" and around == ARTICLE else PLACES.get(name, 0)) or around
            opened.append((name, here))
            count[name] += 1
    if position <= last:
        # a tag that the page breaks off isn't text
        read(re.split(r"<[a-zA-Z/!?]", html[max(position, last) :], maxsplit=1)[0])
    end_block()
    return blocks


def main_text(html: str, tree: DecisionTree) -> str:
    """The blocks of ``html`` that ``tree`` takes for main text, joined by spaces."""
    blocks = text_blocks(html)
    none = Block("", 0, 0.0, 0)
    around = [none, *blocks, none]
    return " ".join(
        block.text
        for before, block, after in zip(around, blocks, around[2:])
        if tree.decide((*block[1:3], *before[1:3], *after[1:3], block.place))
    )


def extract_main_text(pages: DataFrame, labelled: Sequence[LabelledBlock] = LABELLED_BLOCKS) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; nothing else is dropped or cut. A null or
    empty page has an empty text. Repeated rows, null ids and null urls are
    read like others; other columns are ignored.
    """
    tree = fit_tree(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", tree) for html in batch["html"].to_pylist()]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"]
            )

    columns = [F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")]]
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the table ``pages``."""
    return extract_main_text(read_input(spark, data_dir, "pages"))
