"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block is described by its
word count and link density, those of the blocks before and after it, and
whether its surroundings are marked as article or as page furniture.  A small
decision tree, trained on the labelled blocks below, tells content from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.store import in_small_batches

# Labelled blocks: words in the block before, in this one and in the one after;
# link density of the same three; surroundings (-1 furniture, 0 unmarked,
# 1 article); 1 if the block is content.
LABELLED_BLOCKS = """
0 1 1      0 1 1         -1 0
1 1 1      1 1 1         -1 0
2 3 2      1 1 1         -1 0
1 4 12     1 1 0         -1 0
1 8 6      1 0 0         -1 0
0 30 60    0 0 0         -1 0
120 12 0   0 0 0         -1 0
80 45 0    0 0.1 0       -1 0
40 60 55   0 0 0         -1 0
6 2 2      0 0 0         -1 0
90 3 3     0 1 1         -1 0
15 25 30   0.2 0.3 0.4   -1 0
0 200 90   0 0 0         -1 0
9 8 70     0 0 0          1 1
8 70 40    0 0 0          1 1
70 1 55    0 0 0          1 1
55 4 9     0 0 0          1 1
40 12 0    0 0 0          1 1
30 90 0    0 0.1 0        1 1
1 6 5      1 0 0          1 1
12 160 3   0 0.05 0       1 1
3 2 1      0 0 0          1 1
1 1 1      0 0 0          1 1
2 140 6    0 0 0          1 1
6 3 240    0 0 0          1 1
85 60 4    0 0 0          1 1
110 7 95   0 0 0          1 1
130 1 2    0 0 0          1 1
150 220 8  0 0 0          1 1
240 35 0   0 0 0          1 1
300 5 300  0 0 0          1 1
95 80 20   0 0 0.3        1 1
5 45 3     0.3 0 0        1 1
20 2 6     0 0 1          1 1
70 15 5    0 0 1          1 1
50 20 60   0 0.35 0       1 1
60 9 2     0 1 1          1 0
9 4 4      1 1 1          1 0
4 5 0      1 0.9 0        1 0
80 3 12    0 1 0          1 0
0 1 1      0 1 1          0 0
1 2 1      1 1 1          0 0
2 5 3      1 0.8 1        0 0
3 4 6      1 0 0          0 0
5 6 4      0 0 0          0 0
90 7 2     0 0 1          0 0
4 8 40     1 0 0          0 0
8 40 65    0 0 0          0 1
2 3 2      0 0 0          0 0
100 4 0    0 0 0          0 0
30 6 1     0 0 1          0 0
3 25 90    0 0 0          0 1
90 140 200 0 0 0          0 1
200 19 60  0 0 0          0 1
40 65 30   0 0 0          0 1
65 30 80   0 0.05 0       0 1
30 22 50   0 0.1 0        0 1
50 18 4    0 0 1          0 1
45 35 0    0 0.6 0        0 0
20 28 25   0.7 0.7 0.8    0 0
60 120 9   0 0.1 0        0 1
"""

# A comment, a tag, or what begins like one and is never finished.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z!?/][^>]*(?:>|\Z)",
                    re.S)
# Elements whose content is never shown as text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "textarea",
           "select", "button", "canvas", "math", "audio", "video"}
# Elements that flow inside a line of text; every other tag starts a new block.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong",
           "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Of the hidden elements, those whose content is no markup: without an end tag they last until the page ends.
_RAW = {"script", "style", "title", "textarea", "iframe"}
_BREAKS_WORDS = {"br", "img", "wbr"}
_CONTAINERS = {"div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "table",
               "menu", "dialog", "details", "figure", "fieldset"}
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|"
    r"respond|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Names that tell what stands beside or inside an element, not what it is.
_LAYOUT_NAMES = re.compile(r"\S*(?<![a-z])(?:has|no|with|without)[_-]\S+", re.I)
_ARTICLE_HEADERS = re.compile(r"(?<![a-z])(?:article|entry|post|story)[_-]+header(?![a-z])", re.I)
_COMMENTS = re.compile(r"(?<!\S)(?:comment|reply)(?![a-z])", re.I)


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    place: int


@dataclass
class Element:
    """A container: what its tag and names say (-1 furniture, 0 nothing, 1 article), and what it holds."""
    tag: str
    mark: int
    outer: int
    words: float = 0.0
    holds_lead: bool = False


def mark_of(tag: str, attributes: str) -> int:
    """Whether an element's tag and names mark it as furniture (-1) or article (1)."""
    names = _LAYOUT_NAMES.sub(" ", " ".join("".join(found) for found in _NAMES.findall(attributes)))
    if tag in ("article", "main"):
        return -1 if tag == "article" and _COMMENTS.search(names) else 1
    if _ARTICLE_HEADERS.search(names):
        return 1
    return -1 if tag in _FURNITURE or _FURNITURE_NAMES.search(names) else 0


def places(elements: list[Element]) -> list[int]:
    """Whether each element lies in furniture (-1) or an article (1).

    Some pages wrap everything in a form or in an element named after a part of it.
    What holds most of a page's words outside links, and its first headline, article
    or main element, is therefore no furniture, whatever its names say.
    """
    for element in reversed(elements[1:]):
        elements[element.outer].words += element.words
        elements[element.outer].holds_lead |= element.holds_lead
    found = [0]
    for element in elements[1:]:
        outer, mark = found[element.outer], element.mark
        if element.tag == "header" and mark == 0 and outer != 1:
            mark = -1
        if mark == -1 and 2 * element.words > elements[0].words and (element.holds_lead or element.tag == "form"):
            mark = 0
        found.append(1 if element.tag == "main" else -1 if -1 in (outer, mark) else mark or outer)
    return found


def text_blocks(page: str | None) -> list[Block]:
    """Cut a page into its visible blocks of text, in page order."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    elements = [Element("", 0, 0)]
    open_elements = [0]
    leads, never_closed = {"h1", "article", "main"}, set()
    in_link = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in parts)).split())
        if text:
            linked = len(" ".join(part for part, link in parts if link).split())
            count = len(text.split())
            # The place is the element's number until all elements are known.
            blocks.append(Block(text, count, min(1.0, linked / count), open_elements[-1]))
            elements[open_elements[-1]].words += count - min(count, linked)
        parts.clear()

    page, at = page or "", 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        parts.append((page[at:token.start()] if token else page[at:], in_link))
        if not token:
            break
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if tag in _HIDDEN:
            if not token[1] and not token[3].endswith("/") and tag not in never_closed:
                end = re.compile(rf"</{tag}(?![a-z0-9:-])[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in _RAW:
                    at = len(page)
                else:
                    never_closed.add(tag)
            continue
        if tag == "a":
            in_link = not token[1]
        if tag in _INLINE:
            if tag in _BREAKS_WORDS:
                parts.append((" ", in_link))
            continue
        close_block()
        if tag in _CONTAINERS:
            if not token[1]:
                elements.append(Element(tag, mark_of(tag, token[3]), open_elements[-1]))
                open_elements.append(len(elements) - 1)
            elif any(tag == elements[number].tag for number in open_elements):
                while elements[open_elements.pop()].tag != tag:
                    pass
        if tag in leads and not token[1]:
            leads.remove(tag)
            elements[open_elements[-1]].holds_lead = True
    close_block()
    found = places(elements)
    for block in blocks:
        block.place = found[block.place]
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """Word counts and link densities of each block and its neighbours, and its surroundings."""
    words = np.array([0, *(b.words for b in blocks), 0], float)
    links = np.array([0, *(b.link_density for b in blocks), 0], float)
    return np.column_stack([words[:-2], words[1:-1], words[2:], links[:-2], links[1:-1], links[2:],
                            [b.place for b in blocks]])


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """Grow a decision tree by the largest fall in Gini impurity: a label, or (feature, limit, low, high)."""
    if depth == 0 or len(set(labels)) == 1:
        return int(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, limit), key=lambda split: split[0])
    if best[0] == np.inf:
        return int(labels.mean() >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1)


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """1 for each row that the tree takes for content."""
    if isinstance(tree, int):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, classify(low, rows), classify(high, rows))


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The labelled table as features and labels."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return table[:, :-1], table[:, -1]


def main_text(page: str | None, tree) -> str:
    """The blocks that the tree takes for content, joined by empty lines."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, keep in zip(blocks, classify(tree, features(blocks))) if keep)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` (the main text) and ``n_chars`` (its code points) to every page.

    A null or empty page has an empty text.  Tags that are cut off or never
    closed end with the page.  Columns of those two names are replaced.
    """
    tree = train_tree(*labelled_blocks())

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, tree)).astype(object)

    return in_small_batches(pages).withColumn("text", extract(F.col(html_column))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every row of ``pages``, without menus, adverts and other page furniture."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
