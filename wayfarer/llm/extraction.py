"""Main text of web pages from flat text blocks.

A page is cut into blocks of text. Each has its word count and link density, those of
its neighbours, and whether the markup around it belongs to an article or to page
furniture. A small decision tree, trained on the labelled rows below, says which blocks
are main text. Null and empty pages have none. Repeated rows each get their text, and
further columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page. Without an end tag they last to its end.
UNSEEN = "script|style|noscript|template|iframe|title|textarea"
#: Elements that are not seen up to their end tag. Without one, only the tag itself is left out.
CLOSED = "svg|math|object|canvas|select|button"
ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
#: A comment, an element that is not seen, or a tag with its attributes.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<(?:svg|math)\b{ATTRIBUTES}(?<=/)>|<({CLOSED})\b[^>]*+>(?:(?:[^<]++|<(?!/?\2\b))*+</\2\s*+>)?"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>|<[!?/][^>]*+>",
    re.S | re.I,
)
#: Elements that end without an end tag, at the next one of their kind or with what holds them.
ITEMS = set("p li td tr th dt dd option".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are page furniture with all they hold, except a main element.
FURNITURE = set("nav aside footer form menu dialog fieldset address".split())
#: Words in a class, id or role that mark page furniture, and words that mark an article.
FURNITURE_HINTS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE_HINTS = set("article content main post story entry".split())
#: Furniture that may hold articles of its own, such as comments and teasers of other pages.
COMPANIONS = set("ad ads advert adverts advertisement comment comments promo promotion related replies reply sidebar sponsor sponsored widget".split())
#: Words that turn a compound name into a statement about a page or its topic: has-sidebar, category-social.
ABOUT = set("has have with without no not is supports category tag topic type format layout".split())
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WHITE = re.compile(r"\s+")

#: Labelled blocks: words and share of them in links, both of the block before and of the one after, surroundings
#: (-1 furniture, 0 unknown, 1 article), and whether the block is main text.
LABELLED = """
1 1.0 0 0.0 1 1.0 -1 0
1 1.0 1 1.0 1 1.0 -1 0
6 1.0 3 1.0 40 0.0 -1 0
12 0.0 5 0.0 60 0.0 -1 0
45 0.0 30 0.0 20 0.0 -1 0
90 0.1 60 0.0 0 0.0 -1 0
9 0.2 120 0.0 0 0.0 -1 0
3 0.0 0 0.0 0 0.0 -1 0
1 0.0 80 0.0 60 0.0 1 1
1 0.0 0 0.0 0 0.0 1 1
2 0.0 3 0.0 2 0.0 1 1
8 0.0 10 0.0 90 0.0 1 1
15 0.1 40 0.0 12 0.0 1 1
70 0.0 8 0.0 50 0.0 1 1
160 0.2 70 0.0 1 0.0 1 1
5 1.0 60 0.0 40 0.0 1 1
30 0.5 50 0.0 60 0.0 1 1
1 1.0 1 1.0 1 1.0 0 0
3 1.0 2 1.0 4 1.0 0 0
5 0.8 30 0.0 2 1.0 0 0
2 0.0 1 0.0 1 0.0 0 0
4 0.0 2 0.0 3 0.0 0 0
6 0.0 3 0.0 5 0.0 0 0
20 0.9 20 0.0 20 0.0 0 0
40 0.7 3 0.0 8 0.0 0 0
25 0.0 30 0.0 40 0.0 0 1
60 0.0 4 0.0 80 0.0 0 1
90 0.1 60 0.0 3 0.0 0 1
300 0.0 0 0.0 20 0.0 0 1
300 0.0 40 0.0 9 0.0 0 1
300 0.0 0 0.0 0 0.0 0 1
120 0.0 3 0.0 12 0.0 0 1
60 0.0 20 0.0 26 0.0 0 1
40 0.0 2 0.0 3 0.0 0 1
30 0.0 90 0.0 16 0.0 0 1
20 0.0 300 0.0 0 0.0 0 1
13 0.0 2 0.0 4 0.0 0 1
13 0.0 60 0.0 20 0.0 0 1
18 0.0 0 0.0 70 0.0 0 1
16 0.0 0 0.0 0 0.0 0 1
5 0.0 0 0.0 20 0.0 0 1
8 0.0 3 0.0 13 0.0 0 1
12 0.0 12 0.0 25 0.0 0 1
7 0.0 40 0.0 60 0.0 0 1
4 0.0 55 0.0 70 0.0 0 1
3 0.0 90 0.0 35 0.0 0 1
3 0.0 40 0.0 0 0.0 0 1
9 0.0 13 0.0 4 0.0 0 1
12 0.0 30 0.0 12 0.0 0 1
12 0.0 12 0.0 12 0.0 0 1
11 0.0 3 0.0 6 0.0 0 1
12 0.0 0 0.0 0 0.0 0 1
8 0.0 0 0.0 12 0.0 0 1
7 0.0 6 0.0 2 0.0 0 1
7 0.0 1 0.0 9 0.0 0 1
7 0.0 0 0.0 0 0.0 0 1
5 0.0 7 0.0 0 0.0 0 1
3 0.0 0 0.0 7 0.0 0 1
6 0.0 2 0.0 8 0.0 0 1
6 0.0 0 0.0 6 0.0 0 0
4 0.0 6 0.0 6 0.0 0 0
5 0.0 6 0.0 0 0.0 0 0
2 0.0 6 0.0 3 0.0 0 0
6 0.0 0 0.0 0 0.0 0 0
5 0.0 60 0.0 20 0.0 -1 0
8 0.0 3 0.0 40 0.0 -1 0
6 0.0 90 0.0 0 0.0 -1 0
30 0.0 0 0.0 60 0.0 -1 0
200 0.0 60 0.0 60 0.0 -1 0
16 0.0 4 0.0 12 0.0 -1 0
40 0.45 30 0.0 30 0.0 0 1
25 0.4 0 0.0 8 0.0 0 1
70 0.5 60 0.0 12 0.0 0 1
10 0.5 40 0.0 30 0.0 0 1
2 1.0 40 0.0 3 1.0 0 0
4 1.0 0 0.0 60 0.0 0 0
3 1.0 80 0.0 70 0.0 0 0
8 0.8 60 0.0 0 0.0 0 0
12 0.9 5 1.0 30 0.0 0 0
25 1.0 0 0.0 90 0.0 0 0
60 0.9 40 0.0 40 0.0 0 0
30 0.7 3 0.0 3 0.0 0 0
40 1.0 30 0.0 60 0.0 1 1
30 0.9 2 1.0 4 1.0 1 1
6 1.0 20 0.0 0 0.0 1 1
3 1.0 1 1.0 30 0.0 1 1
20 1.0 0 0.0 0 0.0 1 1
2 0.0 1 0.0 0 0.0 1 1
14 0.0 6 1.0 7 1.0 0 0
20 0.0 8 1.0 5 1.0 0 0
9 0.0 5 1.0 9 1.0 0 0
25 0.0 10 1.0 8 0.9 0 0
12 0.0 7 1.0 6 1.0 0 0
7 0.0 9 0.9 12 1.0 0 0
45 0.0 5 1.0 60 0.0 0 1
20 0.0 3 1.0 40 0.0 0 1
12 0.0 2 1.0 90 0.0 0 1
8 0.0 4 1.0 30 0.0 0 1
18 0.0 1 1.0 0 0.0 0 1
30 0.0 70 0.0 6 1.0 0 1
10 0.0 40 0.0 4 1.0 0 1
8 0.0 25 0.0 9 1.0 0 1
80 0.0 6 1.0 5 1.0 0 1
45 0.0 2 1.0 3 1.0 0 1
12 0.0 9 0.0 4 1.0 0 1
9 0.0 4 0.0 8 1.0 0 1
20 0.0 12 0.0 2 1.0 0 1
15 0.0 3 0.0 9 1.0 0 1
25 0.0 8 0.0 5 1.0 0 1
3 0.0 40 0.0 3 1.0 0 1
2 0.0 60 0.0 9 1.0 0 1
5 0.0 15 0.0 2 1.0 0 1
3 0.0 4 0.0 5 0.0 1 1
2 0.0 2 0.0 3 0.0 1 1
5 0.0 3 0.0 1 1.0 1 1
4 0.0 1 0.0 6 0.0 1 1
1 0.0 4 0.0 0 0.0 1 1
12 0.0 6 1.0 7 1.0 1 1
4 0.0 1 1.0 300 0.0 0 1
5 0.0 2 1.0 27 0.0 0 1
2 0.0 4 1.0 45 0.0 0 1
6 0.0 1 1.0 9 0.0 0 1
3 0.0 9 0.0 12 0.0 0 1
5 0.0 8 0.0 2 1.0 0 1
6 0.0 20 0.0 4 1.0 0 1
4 0.0 30 0.0 6 1.0 0 1
3 1.0 2 1.0 3 1.0 1 1
4 1.0 3 1.0 2 1.0 1 1
2 1.0 9 0.0 3 1.0 1 1
5 1.0 3 1.0 12 0.0 1 1
1 1.0 2 0.0 2 0.0 1 1
8 0.9 5 1.0 6 1.0 1 1
4 0.0 6 1.0 6 1.0 1 1
3 0.0 9 1.0 20 0.0 1 1
6 0.0 5 0.0 2 0.0 1 1
6 0.0 8 0.0 3 1.0 1 1
5 0.0 6 0.0 6 0.0 1 1
3 0.0 3 0.0 3 0.0 1 1
7 0.0 8 1.0 40 0.0 0 1
14 0.0 6 1.0 25 0.0 0 1
9 0.0 10 1.0 12 0.0 0 1
20 0.0 7 1.0 9 0.0 0 1
5 0.0 9 1.0 50 0.0 0 1
6 0.0 8 0.0 6 0.0 0 1
5 0.0 7 0.0 20 0.0 0 1
6 0.0 9 0.0 0 0.0 0 1
1 0.0 8 0.0 11 0.0 0 1
2 0.0 9 0.0 8 0.0 0 1
2 0.0 8 0.0 4 0.0 0 1
1 0.0 10 0.0 9 0.0 0 1
"""


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    surroundings: int


def _hints(attributes: str) -> tuple[set[str], set[str]]:
    """Words in an element's names that mark it as furniture, and those that mark it as an article."""
    furniture, article = set(), set()
    for name in " ".join("".join(m.groups("")) for m in HINTS.finditer(attributes)).lower().split():
        parts = re.findall("[a-z]+", name)
        marks = FURNITURE_HINTS.intersection(parts)
        if not marks:
            article |= ARTICLE_HINTS.intersection(parts)
        # post-comments are comments, but content-sidebar-wrap holds both and entry-header has the title.
        elif not ABOUT.intersection(parts) and (
            not ARTICLE_HINTS.intersection(parts) or (parts[-1] in FURNITURE_HINTS and parts[-1] != "header")
        ):
            furniture |= marks
    return furniture, article


def _surroundings(tag: str, attributes: str, outer: int) -> int:
    """Whether an element is furniture (below 0), an article (1) or neither (0), given what holds it.

    A main element ends any furniture around it. An article ends that of a generic
    wrapper (-1), but not that of companions and furniture elements (-2).
    """
    if tag == "main":
        return 1
    furniture, article = _hints(attributes)
    if tag in ("html", "body"):
        furniture = set()
    if outer < -1 or tag in FURNITURE or (tag == "header" and not outer) or furniture & COMPANIONS:
        return -2
    if furniture or (outer < 0 and tag != "article"):
        return -1
    return 1 if outer > 0 or tag == "article" or (article and tag != "body") else 0


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order.

    A link may hold several blocks. One without an end tag ends with the element that holds it.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    link: tuple[int, str] | None = None
    item = ""
    open_tags: list[tuple[str, int]] = []

    def close() -> None:
        nonlocal linked
        text = WHITE.sub(" ", "".join(parts)).strip()
        if text:
            words = text.count(" ") + 1
            blocks.append(Block(text, words, min(1.0, linked / words), open_tags[-1][1] if open_tags else 0))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            linked += len(text.split()) if link else 0

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if tag == "a":
            link = None if found[3] else (len(open_tags), item)
        elif tag == "br" or tag == "img":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
            if tag in ITEMS:
                if link and link[1] == tag:
                    link = None
                item = "" if found[3] else tag
            elif found[3]:
                if any(name == tag for name, _ in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
                if link and len(open_tags) < link[0]:
                    link = None
                item = ""
            elif tag not in VOID and not found[5].endswith("/"):
                open_tags.append((tag, _surroundings(tag, found[5], open_tags[-1][1] if open_tags else 0)))
                item = ""
    add(page[at:])
    close()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: words and link density of the block, the one before and the one after, and its surroundings."""
    sizes = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    return np.array([
        [*sizes[i + 1], *sizes[i], *sizes[i + 2], max(b.surroundings, -1)] for i, b in enumerate(blocks)
    ], float)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 12) -> tuple | int:
    """A decision tree by least Gini impurity: (feature, threshold, at most, above), or a label."""
    if depth == 0 or labels.min() == labels.max():
        return int(2 * labels.sum() > len(labels))
    splits = []
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, f] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            splits.append((impurity, f, threshold))
    if not splits:
        return int(2 * labels.sum() > len(labels))
    _, f, threshold = min(splits)
    low = rows[:, f] <= threshold
    return f, threshold, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def train(table: str = LABELLED) -> tuple | int:
    """The tree of a labelled table."""
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow(rows[:, :-1], rows[:, -1])


def is_main(tree: tuple | int, row: np.ndarray) -> bool:
    while not isinstance(tree, int):
        f, threshold, low, high = tree
        tree = low if row[f] <= threshold else high
    return bool(tree)


def main_text(page: str | None, tree: tuple | int) -> str:
    """Main blocks of a page, joined by line ends."""
    blocks = text_blocks(page or "")
    return "\n".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page and its length in code points; one row per input row."""
    tree = train()
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    kind = dict(rows.dtypes)
    texts = rows.mapInArrow(run, f"page_id {kind['page_id']}, url {kind['url']}, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
