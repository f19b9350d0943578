"""Main text of web pages by tag-path ratios.

Content tends to stand under a few root-to-leaf tag paths with much text and
punctuation per node, menus and notices under paths with little of either. The
ratios of all paths of a page are smoothed along the page, fused and compared
with a threshold; the element that holds the selected paths is the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
_NEVER_CONTENT = frozenset("head nav footer aside form script style noscript template button select textarea input "
                           "svg canvas iframe object audio video dialog menu map title".split())
_ARTICLE = frozenset("article main".split())
_SECTIONS = frozenset("html body article main section div td".split())
#: Words in class, id and role attributes that mark what surrounds an article.
_BESIDE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
                    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription "
                    "signup login sidebar sidebars menu nav navbar navigation breadcrumb breadcrumbs header masthead "
                    "footer comment comments commentlist disqus reply replies respond share sharing social related "
                    "recommended recommendations pagination pager widget widgets toolbar complementary contentinfo "
                    "search hidden skip".split())
#: Words that names of such parts are put together with: sidebar-left, related-posts, comment-list.
_COMPOUNDS = frozenset("area articles bar block blocks bottom box button buttons container content entries entry form "
                       "global group holder icon icons inner item items left link links list main module more news "
                       "outer page panel post posts primary right secondary section site slot stories top unit wp wrap "
                       "wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that the start of another one ends, up to the nearest of the elements that can hold it.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_ATTRIBUTE_WORD = re.compile(r"[a-z]+")
_STATE = re.compile(r"\b(?:has|with|no)[-_][a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    path: str
    beside: bool
    #: The outermost element around this one, or itself, that its name may mark as no part of the article; 0 for none.
    unclear: int = 0


@dataclass(slots=True)
class _Block:
    element: int
    path: str
    pieces: list[str] = field(default_factory=list)


def _named_beside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> tuple[bool, bool]:
    """Whether an element's names mark it as no part of the article, and whether they may do so.

    Ids are often made from headings, such as related-work, and so are names
    inside an article: there a single word of a longer name decides nothing.
    """
    sure = maybe = False
    for attribute, value in attrs:
        if not value or attribute not in ("class", "id", "role") or attribute == "id" and tag in _HEADINGS:
            continue
        for name in value.split():
            words = set(_ATTRIBUTE_WORD.findall(_STATE.sub("", _CAMEL.sub(" ", name).lower())))
            if in_article:  # an article's own header holds its title
                words.discard("header")
            if words & _BESIDE:
                whole = words <= _BESIDE | _COMPOUNDS or attribute != "id" and not in_article
                sure, maybe = sure or whole, maybe or not whole
    return sure, maybe


class _Page(HTMLParser):
    """Elements of a page and its text blocks: runs of text that no block-level tag interrupts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", -1, "", False)]
        self.blocks: list[_Block] = []
        self._open = [0]
        self._new_block = True

    def _leave(self, depth: int) -> None:
        if any(self.elements[i].tag not in _INLINE for i in self._open[depth:]):
            self._new_block = True
        del self._open[depth:]

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[depth]].tag
            if tag in tags:
                return self._leave(depth)
            if tag in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in _INLINE:
                self.handle_data(" ")
            else:
                self._new_block = True
            return
        if tag not in _INLINE:
            self._end_open({"p"}, {"button", "td", "th", "table", "object"})
            self._new_block = True
        if tag in _ENDS:
            self._end_open(*_ENDS[tag])
        parent = self._open[-1]
        in_article = any(self.elements[i].tag in _ARTICLE for i in self._open)
        named, unclear = _named_beside(tag, attrs, in_article)
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true"
                     or name == "style" and "display:none" in (value or "").replace(" ", "") for name, value in attrs)
        beside = self.elements[parent].beside or tag in _NEVER_CONTENT or hidden \
            or tag == "header" and not in_article \
            or tag not in _ARTICLE and tag not in ("html", "body") and named
        unclear = unclear and tag not in _ARTICLE and tag not in ("html", "body")
        self.elements.append(_Element(tag, parent, f"{self.elements[parent].path}/{tag}", beside,
                                      self.elements[parent].unclear or (len(self.elements) if unclear else 0)))
        self._open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self.elements[self._open[depth]].tag == tag:
                return self._leave(depth)
            if tag in _INLINE and self.elements[self._open[depth]].tag not in _INLINE:
                return None

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if self.elements[element].beside:
            return
        if self._new_block:
            if not data.strip():
                return
            while self.elements[element].tag in _INLINE:
                element = self.elements[element].parent
            self.blocks.append(_Block(element, self.elements[element].path))
            self._new_block = False
        self.blocks[-1].pieces.append(data)


def content_paths(paths: list[str], texts: list[str]) -> set[str]:
    """Tag paths whose blocks hold content: fused and smoothed text and punctuation ratios reach the threshold."""
    length, punctuation, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in zip(paths, texts, strict=True):
        length[path] += len(text)
        punctuation[path] += len(_PUNCTUATION.findall(text))
        nodes[path] += 1
    ratio = np.array([length[p] / nodes[p] * (1 + punctuation[p] / nodes[p]) for p in paths])
    beside = np.pad(ratio, 1, mode="edge")
    smooth = (beside[:-2] + 2 * ratio + beside[2:]) / 4
    score = defaultdict(float)
    for path, value in zip(paths, np.sqrt(smooth * ratio), strict=True):
        score[path] = max(score[path], value)
    threshold = np.std(list(score.values()))
    return {path for path, value in score.items() if value >= threshold}


def _article(page: _Page, blocks: list[_Block], texts: list[str], chosen: set[str], share: float) -> int:
    """The article or main element around at least ``share`` of the text under content paths.

    Without one it is the lowest section that holds all of that text, and the
    page's title: an article can consist of several sections of unlike lengths.
    """
    weight: dict[int, int] = defaultdict(int)
    total = 0
    for block, text in zip(blocks, texts, strict=True):
        if block.path in chosen:
            total += len(text)
            element = block.element
            while element >= 0:
                weight[element] += len(text)
                element = page.elements[element].parent
    above = max(element for element, held in weight.items() if held >= share * total)
    while above:  # a section inside an article is a part of it
        if page.elements[above].tag in _ARTICLE:
            return above
        above = page.elements[above].parent
    held: dict[int, int] = defaultdict(int)
    wanted = [b.element for b in blocks if b.path in chosen or page.elements[b.element].tag == "h1"]
    for element in wanted:
        while element >= 0:
            held[element] += 1
            element = page.elements[element].parent
    lowest = max(element for element, n in held.items() if n == len(wanted))
    while lowest and page.elements[lowest].tag not in _SECTIONS:
        lowest = page.elements[lowest].parent
    return lowest


def main_text(html: str | None, share: float = 0.8) -> str:
    """The article of one page: its blocks in page order, joined by an empty line; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    found = [(block, text) for block in page.blocks if (text := " ".join("".join(block.pieces).split()))]
    if not found:
        return ""
    chosen = content_paths([block.path for block, _ in found], [text for _, text in found])
    # parts whose names leave it open belong to the article if any of their text is under a content path
    unclear = lambda block: page.elements[block.element].unclear
    content = {0} | {unclear(block) for block, _ in found if block.path in chosen}
    found = [(block, text) for block, text in found if unclear(block) in content]
    blocks, texts = [list(x) for x in zip(*found, strict=True)]
    article = _article(page, blocks, texts, chosen, share)
    kept = []
    for block, text in found:
        element = block.element
        while element > article:  # elements are numbered in page order, so parents have lower numbers
            element = page.elements[element].parent
        if element == article:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", output: str = "text") -> DataFrame:
    """Add each page's main text to its row, in a column that replaces one of the same name.

    Null and empty pages, and pages without text outside menus, notices and the
    like, have an empty text. Broken markup is read as browsers do: open
    elements end with what holds them. All other columns and all rows stay.
    """
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    from pyspark.sql.functions import pandas_udf
    return pages.withColumn(output, pandas_udf(texts, "string")(pages[html_col]))
