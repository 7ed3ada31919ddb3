"""The main text of web pages, without menus, adverts and other surroundings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Elements that end the line of text before them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section
summary table tbody td tfoot th thead tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the text of an article.
NEVER = frozenset("""annotation annotation-xml aside button canvas datalist dialog footer form head iframe input label menu nav
noframes noscript object script search select style svg template textarea title""".split())
# Words in class, id and role that mark surroundings.
MARKS = frozenset("""ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies consent disclaimer discussion disqus footer gdpr header masthead menu modal nav
navbar navigation newsletter notice notification outbrain pager pagination popup promo promotion related replies reply
respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar
widget""".split())
# Words that say nothing about what an element holds: with one of them a mark stays a mark.
NEUTRAL = frozenset("""area articles block body bottom box button buttons col container content form global group inner item
items js left link links list main outer page panel post posts primary reader right row secondary section site slot stories
text top unit user users wrap wrapper""".split())
COMMENTS = frozenset("comment comments replies reply".split())
# Elements that can hold a whole article.
HOLDERS = frozenset("article body div html main section table tbody td tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag of their own end where one of these begins, unless a list or table lies between.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("tr",), "tbody": ("tbody", "thead"), "tfoot": ("tbody", "thead")}
BOUNDS = frozenset("dl ol table ul".split())
REACH = 3  # lines to each side that smoothing looks at


class Element(NamedTuple):
    """An open element, with what it takes over from those around it."""

    name: str
    number: int
    hidden: bool = False
    holder: int = 0  # the innermost element that can hold an article
    doubt: int = 0  # the outermost element whose names only hint at surroundings
    in_link: bool = False
    in_heading: bool = False
    in_article: bool = False


class Line(NamedTuple):
    text: str
    tags: int
    holder: int
    doubt: int
    telling: bool  # a heading, or words that are no link
    title: bool


class LineParser(HTMLParser):
    """Collects lines of text with their number of tags and the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        self.count: Counter[str] = Counter()  # open elements by name
        self.elements = [("", 0)]  # name and the element around it, by number
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = 0
        self.telling = False

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = self.open[-1]
            self.lines.append(Line(text, self.tags, at.holder, at.doubt, self.telling, self.count["h1"] > 0))
            self.tags = 0
        self.text = []
        self.telling = False

    def _close(self, names: Container[str], bounds: Container[str] = ()) -> None:
        """Ends the innermost open element with one of the names, and all in it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name in names:
                self.count.subtract(e.name for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].name in bounds:
                return

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
            if self.count["p"]:  # a block ends an open paragraph
                self._close(("p",), BLOCKS - {"p"})
            if tag in ENDED_BY and any(self.count[name] for name in ENDED_BY[tag]):
                self._close(ENDED_BY[tag], BOUNDS)
        if tag in VOID:
            self.text.append(" " if tag in ("br", "wbr", "img", "input") else "")
            return
        around, number = self.open[-1], len(self.elements)
        marked = None if around.hidden else self._marked(tag, attrs, around.in_article)
        self.elements.append((tag, around.number))
        self.count[tag] += 1
        self.open.append(Element(
            tag, number, around.hidden or tag in NEVER or marked is True, number if tag in HOLDERS else around.holder,
            around.doubt or (number if marked is None and not around.hidden else 0),
            around.in_link or (tag == "a" and any(name == "href" for name, _ in attrs)),
            around.in_heading or tag in HEADINGS, around.in_article or tag in ("article", "main")))

    def _marked(self, tag, attrs, in_article) -> bool | None:
        """Whether an element is named as surroundings; None if its names only hint at it, as in ``ad-free``."""
        if tag in ("html", "body", "main"):
            return False
        if tag == "header":  # the heading of an article belongs to it, that of the page does not
            return not in_article
        if not attrs:
            return False
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true":
            return True
        named = ("class", "id", "role")
        if in_article and (tag in HEADINGS or tag == "section"):  # their ids are often made from the heading's words
            if tag == "section" and (values.get("id") or "").lower() in MARKS - {"discussion"}:
                return True
            named = ("class", "role")
        marks = COMMENTS if tag == "article" else MARKS - {"header", "masthead"} if in_article else MARKS
        hint = False
        for name in " ".join(values.get(k) or "" for k in named).split():
            words = {w for w in re.split(r"[_\W\d]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w}
            if not marks.isdisjoint(words):
                if words <= marks | NEUTRAL:
                    return True
                hint = tag != "article"
        return None if hint else False

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
        if self.count[tag]:
            self._close((tag,))

    def handle_data(self, data):
        at = self.open[-1]
        if not at.hidden:
            self.text.append(data)
            if not self.telling and (at.in_heading or not at.in_link):
                self.telling = any(map(str.isalnum, data))

    def close(self):
        super().close()
        self._end_line()


def dense_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines lie in dense text: text-to-tag ratios, smoothed and split into two clusters."""
    ratio = lengths / np.maximum(tags, 1)
    kernel = np.exp(-(np.arange(-REACH, REACH + 1) ** 2) / (2 * sigma**2))
    weight = np.convolve(np.ones(len(ratio)), kernel)[REACH:-REACH]
    smooth = np.convolve(ratio, kernel)[REACH:-REACH] / weight
    low, high = smooth.min(), smooth.max()
    threshold = None
    while threshold != (low + high) / 2 and low < high:
        threshold = (low + high) / 2
        upper = smooth > threshold
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth > (low + high) / 2 if low < high else np.ones(len(ratio), dtype=bool)


def main_text(html: str | None) -> str:
    """The blocks of the page's content region, joined by an empty line.

    Density of text chooses the region: the article or main element with the
    most dense text, or without such elements the innermost element that
    holds nearly all dense text. Every line in the region belongs to the
    text, short ones too.

    Without an article or main element, parts of the text may lie beside the
    region. There the page's title belongs to the text, and lines in or next
    to dense text that are more than links.

    Elements named as surroundings are left out. Where a name only hints at
    them, as in ``ad-free``, the element stays if most of its text is dense.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    lines, elements = parser.lines, parser.elements
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines])
    dense = dense_lines(sizes, np.array([line.tags for line in lines]))
    doubts = np.array([line.doubt for line in lines])
    told = np.array([line.telling for line in lines])
    if doubts.any():
        balance = np.bincount(doubts, np.where(dense & told, sizes, -sizes))
        stays = (doubts == 0) | (balance[doubts] > 0)
        if stays.any():  # names that hint at surroundings around all text mean nothing
            lines = [line for line, stay in zip(lines, stays, strict=True) if stay]
            sizes, dense, told = sizes[stays], dense[stays], told[stays]

    # Elements are numbered in page order, so those inside an element follow it without a gap.
    holders = np.array([line.holder for line in lines])
    held = np.bincount(holders, sizes * dense, len(elements)).tolist()
    whole = np.bincount(holders, sizes, len(elements)).tolist()
    last = list(range(len(elements)))
    for number in range(len(elements) - 1, 0, -1):
        around = elements[number][1]
        held[around] += held[number]
        whole[around] += whole[number]
        last[around] = max(last[around], last[number])
    articles = [e for e, (name, _) in enumerate(elements) if name in ("article", "main") and whole[e]]
    if articles:
        region = max(articles, key=lambda e: (held[e], whole[e], -e))
    else:
        region = max((e for e in range(len(elements)) if held[e] and held[e] >= 0.9 * held[0]), default=0)
    kept = (holders >= region) & (holders <= last[region])
    if not articles:
        near = np.convolve(dense, np.ones(2 * REACH + 1))[REACH:-REACH] > 0
        kept |= told & (near | np.array([line.title for line in lines]))
    return "\n\n".join(line.text for line, keep in zip(lines, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the column ``text_col`` in place of ``html_col``.

    A null or empty page, or one without text, gives an empty text. Repeated
    pages are each extracted on their own; other columns pass unchanged.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*kept, extract(F.col(html_col).cast("string")).alias(text_col))
