"""Extract the main text of web pages by scoring the page's element tree.

Every text block passes points for its length and commas to the elements around it, less to those further
out. An element's points are discounted by the share of its text that is links. The best element, with the
siblings that score well beside it, is the article. Unless the page marks its article, headings and paragraphs
beside the best element belong to it too, if they are not mostly links. Elements named like menus, adverts or comments
are judged once the page is read, so that a wrapper with such a name never takes the article with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, text_slices

#: Elements that start a new block of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that are never part of an article.
ASIDE = set("""aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg
    template textarea title video""".split())
#: Words of class, id and role that mark such an element.
MARKS = set("""ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related search share sharing sidebar social sponsor sponsored subscribe widget""".split())
ARTICLE = ("article", "main")
#: Words that stand beside a mark in the names of such elements. Any other word may come from a title, as in "search-algorithms".
PLAIN = set("""area bar block bottom box button buttons container form icons inner item items left link links list main outer panel
    post posts right section signup site text thread top widgets wrap wrapper""".split())
#: Open elements that an opening tag ends.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
        "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "thead", "tbody")}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that hold text of their own, and so get few points or none.
TEXTS = (*HEADINGS, "p", "pre", "blockquote", "ol", "ul", "dl", "table")


class Element:
    """An element with sums over its text: ``length``, ``linked`` (in links), ``texts`` (headings, paragraphs and the like) and points."""

    __slots__ = ("tag", "parent", "aside", "marked", "doubtful", "own", "points", "length", "linked", "texts", "kept")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, marked: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.aside, self.marked, self.doubtful = tag, parent, aside, marked, doubtful
        self.clear()

    def clear(self) -> None:
        self.own = self.points = self.length = self.linked = self.texts = 0
        self.kept = False

    def prose(self) -> float:
        return self.length - self.linked

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0

    def is_prose(self) -> bool:
        """Whether this is a heading, paragraph or the like with few links; a short text may have fewer."""
        return self.tag in TEXTS and self.linked <= self.length * (0.5 if self.length > 80 else 0.25)

    def path(self) -> Iterator[Element]:
        at = self
        while at:
            yield at
            at = at.parent


class Page(HTMLParser):
    """Collects text blocks with their elements; tolerates tags that are left open or closed twice."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None)
        self.elements, self.open = [self.at], Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.feed(html)
        self.close()
        self.end_block()
        self.add_up()
        self.drop_clutter()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.at.aside:
            self.blocks.append((self.at, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def add_up(self) -> None:
        """Sum up blocks by element; parents come before their children, so each element is added to its parent once.

        A block's own element gets no points: an article is what holds blocks together. Each step outwards halves them.
        """
        for element in self.elements:
            element.clear()
        for element, text, linked in self.blocks:
            element.own += len(text) / 100 + sum(map(text.count, ",，、،"))
            element.length += len(text)
            element.linked += linked
        for element in reversed(self.elements[1:]):
            parent = element.parent
            parent.points += element.own + element.points / 2
            parent.length += element.length
            parent.linked += element.linked
            parent.texts += element.texts + (element.tag in TEXTS and element.length > 0)

    def drop_clutter(self) -> None:
        """Drop what is named like clutter, unless it holds the largest article, or most of the prose of a page without one."""
        articles = [x for x in self.elements if x.tag in ARTICLE and not x.marked and x.prose() > 0]
        if articles:
            core = {id(x) for x in max(articles, key=Element.prose).path()}
        else:
            core = {id(x) for x in self.elements if x.prose() > self.elements[0].prose() / 2}
        for x in self.elements:
            clutter = x.linked > x.length / 2 or not x.texts and x.tag not in TEXTS if x.doubtful else x.marked
            x.aside = bool(x.parent) and x.parent.aside or clutter and id(x) not in core
        self.blocks = [block for block in self.blocks if not block[0].aside]
        self.add_up()

    def leave(self) -> None:
        self.open[self.at.tag] -= 1
        self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.in_link = True
        elif tag in ("br", "img", "hr"):
            self.parts.append(" ")
        if tag not in BLOCKS and tag not in ASIDE:
            return
        self.end_block()
        while tag in BLOCKS and self.at.tag == "p" or self.at.tag in ENDS.get(tag, ()):
            self.leave()
        names = [set(re.findall("[a-z]+", word)) for name, value in attrs if name in ("class", "role") or name == "id" and tag not in HEADINGS
                 for word in (value or "").lower().split()]
        named = [words for words in names if not MARKS.isdisjoint(words)]
        # Sections are often named after their titles, and so are all parts of an article.
        inside = self.open["article"] or self.open["main"]
        doubtful = bool(named) and all(words - MARKS - PLAIN for words in named) and bool(tag == "section" or inside)
        hidden = any(name == "hidden" for name, _ in attrs)
        aside = tag in ASIDE or tag == "header" and not self.open["article"] or hidden and tag not in ("html", "body", *ARTICLE)
        marked = tag not in ("html", "body") and (bool(named) or tag == "form")
        self.at = Element(tag, self.at, self.at.aside or aside, marked, doubtful)
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if (tag in BLOCKS or tag in ASIDE) and self.open[tag]:
            self.end_block()
            while self.at.tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data):
        self.parts.append(data)
        self.linked += len(data) if self.in_link else 0


def main_text(html: str) -> str:
    """The article's blocks, one per line, each with single spaces; empty if the page has no text."""
    page = Page(html)
    holders = [x for x in page.elements if x.length]
    if not holders:
        return ""
    best = max(holders, key=Element.score)
    # An article or main element around the best one is what the author called the article.
    best = next((x for x in best.path() if x.tag in ARTICLE), best)
    while best.tag not in ARTICLE and best.parent and best.parent.length == best.length:
        best = best.parent
    for x in holders:
        beside = x.parent is best.parent and (x.score() >= best.score() / 5 > 0 or best.tag not in ARTICLE and x.is_prose())
        x.kept = x is best or beside or bool(x.parent) and x.parent.kept
    return "\n".join(text for element, text, _ in page.blocks if element.kept)


def extract_text(pages: DataFrame, html: str = "html", key: str = "page_id") -> DataFrame:
    """``key`` and ``text`` of every page; null or empty html gives an empty text. Whole pages are read."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([main_text(x.as_py() or "") for x in batch.column("html")], pa.string())],
                                             ["key", "text"])

    schema = f"key {pages.schema[key].dataType.simpleString()}, text string"
    return pages.select(F.col(key).alias("key"), F.col(html).alias("html")).mapInArrow(run, schema).withColumnRenamed("key", key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with the page's address."""
    pages = read(spark, data_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    return extract_text(pages, key="page").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
