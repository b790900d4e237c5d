"""Extract the article of a web page by the text that its tag paths carry.

A page's text lies in blocks, and each block at the end of a path of tags from the
root.  Paragraphs of an article share a path with much text and punctuation per
block; menus, notices and link lists share paths with little of either.  For
each path both are averaged and smoothed over the page's order, their product is
compared with the page's average, and the element that holds the text of the paths
above it is the article.  It is returned whole, short paragraphs, headings and lists
included.

Elements that say what they are (``nav``, ``aside``, ``form``, a class ``comments``
and so on) are left out beforehand, wherever they stand.  Unclosed and misplaced
tags are understood as browsers do.  Null and empty pages give an empty text, and so
do pages without an article's worth of text outside such elements.  Repeated rows are
treated alike, and columns other than those returned aren't looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import read

# Tags within a block of text; all others begin a block of their own.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Tags that never have content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may hold an article, as opposed to parts of one.
CONTAINERS = set("html body main article header section div center form table tbody tr td".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that are never part of an article's text.
LEFT_OUT = set(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object option script select style svg "
    "template textarea".split()
)
# Words in classes and ids that mark such elements on pages built from plain tags.
MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# An opening tag ends an open element of its own kind within the same list or table.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"option"}, {"td", "th"}]
PUNCTUATION = re.compile("[,.;:!?،。、，；：！？]")
#: Share of the selected text that an element must hold to be taken for the article.
WHOLE = 0.8


@dataclass
class Element:
    tag: str
    parent: int
    path: int
    left_out: bool


@dataclass
class Block:
    element: int
    text: str
    linked: int


@dataclass
class Page(HTMLParser):
    """The elements and blocks of text of a page, in its order."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1, 0, False)])
    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [0]
        self.open_tags = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.open[-1], text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag in INLINE and not self.marked(tag, attrs):
            return
        self.end_block()
        same = next((kinds for kinds in SIBLINGS if tag in kinds), set())
        while self.elements[self.open[-1]].tag in {"p", *HEADINGS, *same}:
            self.leave()
        if tag in ("article", "main", "h1") and self.open_tags["form"]:
            # Some sites wrap the whole page in a form.
            for i in self.open:
                self.elements[i].left_out &= self.elements[i].tag != "form"
        parent = self.elements[self.open[-1]]
        name = " ".join([tag, *[value or "" for key, value in attrs if key == "class"]])
        path = self.paths.setdefault((parent.path, name), len(self.paths) + 1)
        of_page = tag == "header" and not self.open_tags["article"] + self.open_tags["main"]
        self.elements.append(Element(tag, self.open[-1], path, tag in LEFT_OUT or of_page or self.marked(tag, attrs)))
        self.open.append(len(self.elements) - 1)
        self.open_tags[tag] += 1

    def leave(self) -> str:
        tag = self.elements[self.open.pop()].tag
        self.open_tags[tag] -= 1
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if not self.open_tags[tag]:
            return
        self.end_block()
        while self.leave() != tag:
            pass

    @staticmethod
    def marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        named = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        return not MARKS.isdisjoint(re.split("[^a-z]+", named.lower())) if named else False

    def finish(self) -> None:
        """End the last block and drop those inside elements that are left out."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            # A tag or comment that the page's end cuts off isn't text.
            self.rawdata = ""
        self.close()
        self.end_block()
        for element in self.elements[1:]:
            element.left_out |= self.elements[element.parent].left_out
        self.blocks = [b for b in self.blocks if not self.elements[b.element].left_out]


def path_scores(page: Page) -> np.ndarray:
    """For each block the fused ratios of its path: text and punctuation per block, smoothed over neighbours."""
    path = np.array([page.elements[b.element].path for b in page.blocks])
    count = np.bincount(path)

    def ratio(values: list[int]) -> np.ndarray:
        mean = (np.bincount(path, weights=values) / np.maximum(count, 1))[path]
        return np.convolve(np.pad(mean, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")

    fused = ratio([len(b.text) - b.linked for b in page.blocks]) * (1 + ratio([len(PUNCTUATION.findall(b.text)) for b in page.blocks]))
    return (np.bincount(path, weights=fused) / np.maximum(count, 1))[path]


def article_element(page: Page, selected: np.ndarray) -> int:
    """The innermost container that holds most of the selected text, and the heading over it."""
    held = np.zeros(len(page.elements))
    others = np.zeros(len(page.elements))
    for block, weight in zip(page.blocks, selected):
        held[block.element] += len(block.text) * weight
        others[block.element] += page.elements[block.element].tag not in HEADINGS
    for i in range(len(page.elements) - 1, 0, -1):
        held[page.elements[i].parent] += held[i]
        others[page.elements[i].parent] += others[i]
    headed = {page.elements[b.element].parent for b in page.blocks if page.elements[b.element].tag in HEADINGS}
    best = 0
    # Elements come after their parents, so one pass leads inwards.
    for i, element in enumerate(page.elements[1:], 1):
        if element.parent == best and element.tag in CONTAINERS and held[i] >= WHOLE * held[0]:
            if best in headed and others[i] == others[best]:
                break
            best = i
    return best


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    page = Page()
    page.feed(html or "")
    page.finish()
    if not page.blocks:
        return ""
    score = path_scores(page)
    selected = score >= score.mean() / 2
    article = article_element(page, selected)
    inside = np.zeros(len(page.elements), dtype=bool)
    inside[article] = True
    for i, element in enumerate(page.elements[1:], 1):
        inside[i] |= inside[element.parent]
    kept = [b.text for b, s in zip(page.blocks, selected) if inside[b.element] and (s or 2 * b.linked < len(b.text))]
    return "\n".join(kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """Each page's address, main text and its length in characters."""

    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    texts = pages.select("page_id", "url", F.pandas_udf(extract, "string")("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the folder."""
    return main_texts(read(spark, root, "pages"))
