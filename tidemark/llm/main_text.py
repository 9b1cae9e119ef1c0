"""The main text of web pages, told from menus and notices by how much text stands between the tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_texts, read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements of a page's head; any other one ends it.
HEAD = frozenset("base head link meta noscript script style template title".split())
#: Elements that are never part of an article, and words for such parts in the class, id or role of others.
LEFT_OUT = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template "
                     "textarea".split())
OTHER_PARTS = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
                        "contentinfo cookie cookies disqus footer form login masthead menu modal nav navbar navigation newsletter "
                        "notice notices popup promo related replies search share sharing sidebar signup social sponsor sponsored "
                        "subscribe toolbar widget".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main nav ol p pre section table ul".split())
#: Elements that end an open one of the named kinds, if it is not outside the list or table named after them.
ENDS_SAME = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
             "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Element(NamedTuple):
    name: str
    parent: int
    number: int
    #: Why this is no part of an article: the name of the outermost element that is none, else empty.
    out: str


class Block(NamedTuple):
    """A line of text with the number of tags before and in it, and the element it stands in."""

    text: str
    tags: int
    element: int
    out: bool


class PageReader(HTMLParser):
    """Turns the events of the parser into lines of text, one for each block of the page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, "")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._names: Counter[str] = Counter()
        self._parts: dict[bool, list[str]] = {False: [], True: []}
        self._tags = 0
        # A tag that the end of the page cuts off is no text.
        last = html.rfind("<")
        cut = last > html.rfind(">") and re.match("[a-zA-Z/!]", html[last + 1:last + 2])
        self.feed(html[:last] if cut else html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        for out, parts in self._parts.items():
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                self.blocks.append(Block(text, self._tags, self._open[-1].number, out))
                self._tags = 0

    def _close(self, names: set[str] | frozenset[str], border: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost open element of the given names, but none outside of ``border``."""
        if not any(self._names[name] for name in names):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].name in names:
                if any(element.name not in INLINE for element in self._open[i:]):
                    self._end_block()
                self._names.subtract(element.name for element in self._open[i:])
                del self._open[i:]
                return
            if self._open[i].name in border:
                return

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        around = self._open[-1].out
        if tag in {"article", "main"} and around in {"form", "header", "nav"}:
            around = ""
        if around or tag in LEFT_OUT:
            return around or tag
        names = " ".join(value or "" for name, value in attrs if name in {"class", "id", "role"}).lower()
        words = set(re.split(r"[^a-z]+", re.sub(r"\b(has|no|with|without)[-_]\w+", "", names)))
        if tag == "header" or "header" in words:
            # The header of a page is left out, that of its article is not.
            return "" if words & {"article", "entry", "post"} or self._names["article"] or self._names["main"] else "header"
        others = {"comment", "comments"} if tag in {"article", "main"} else set() if tag in {"html", "body"} else OTHER_PARTS
        return tag if words & others or "hidden" in dict(attrs) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._close({"head"})
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, ENDS_PARAGRAPH - {"p"})
        if tag in ENDS_SAME:
            self._close(*ENDS_SAME[tag])
        if tag not in INLINE:
            self._end_block()
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            above = self._open[-1]
            number = above.number if tag in INLINE else len(self.elements)
            self._open.append(Element(tag, above.number, number, self._left_out(tag, attrs)))
            self._names[tag] += 1
            if tag not in INLINE:
                self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close({tag})

    def handle_data(self, data: str) -> None:
        if self._open[-1].name not in {"script", "style", "title"}:
            self._parts[bool(self._open[-1].out)].append(data)


def text_lines(blocks: list[Block], width: float = 1.0) -> np.ndarray:
    """Which lines carry much text for their tags.

    The ratios of characters to tags are smoothed along the page with a Gaussian curve, so that a
    short line within an article counts with its neighbours. Lines above one standard deviation
    are text.
    """
    ratio = np.array([len(block.text) / max(1, block.tags) for block in blocks])
    reach = int(np.ceil(3 * width))
    curve = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(ratio, curve, "full")[reach:reach + len(ratio)] / np.convolve(np.ones(len(ratio)), curve, "full")[reach:reach + len(ratio)]
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str, share: float = 0.9) -> str:
    """The text of the article of a page, one line for each of its blocks.

    The article is the innermost part of the page with at least ``share`` of the text in lines
    that carry much text. All of its lines are returned, short ones and headings too, but for
    parts that the markup names as something else.
    """
    page = PageReader(html)
    inside = np.array([not block.out for block in page.blocks], bool)
    if not inside.any():
        return ""
    chosen = inside & text_lines(page.blocks)
    if not chosen.any():
        chosen = inside
    n = len(page.elements)
    text, lines, headings = [0] * n, [0] * n, [0] * n
    for block, much, own in zip(page.blocks, chosen, inside):
        text[block.element] += len(block.text) * int(much)
        lines[block.element] += int(own)
        headings[block.element] += int(own and page.elements[block.element].name == "h1")
    for element in page.elements[:0:-1]:
        for counts in (text, lines, headings):
            counts[element.parent] += counts[element.number]
    area = 0
    for element in page.elements[1:]:
        # An element that leaves out the heading, or holds a single line, is no article.
        if (element.parent == area and page.elements[area].name != "article" and text[element.number] >= share * text[0]
                and headings[element.number] == headings[area] and (lines[element.number] > 1 or element.name == "article")):
            area = element.number
    within = [False] * n
    for element in page.elements:
        within[element.number] = element.number == area or within[element.parent]
    return "\n".join(block.text for block in page.blocks if not block.out and within[block.element])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``html`` and any other columns) with the main text of each page in ``text``.

    Character references are decoded, and white space in a block becomes one blank. Null and empty
    pages and those without text give an empty text; cut pages give what there is. Pages of any
    length are read whole, one at a time. Repeated rows get equal results, and an empty table
    gives an empty one. The column ``html`` is not returned; one called ``text`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in pages.columns if c not in {"html", "text"}]
    return map_texts(pages, [*others, "html"], lambda texts: {"text": [main_text(html) for html in texts]}, "text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
