"""Main text of web pages by scoring the element tree.

Every block of text passes points for its length and commas to the elements around it,
discounted by the share of it that is link text. Elements that by tag or role are not part of
an article pass nothing and are left out. A class or id is weaker evidence, as it may name the
topic of a section: see :func:`left_out`. The container with the most points is kept; an
article or main element around it is kept whole, and so is a parent with little link text.
"""

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img br".split())
#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas audio "
    "video dialog menu title".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
#: Words in a class or id that suggest the same.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager sidebar rail footer header masthead topbar toolbar search "
    "share sharing social related recommended comment comments disqus respond replies reply responses discussion widget "
    "skip".split())
#: Those of them that also name what an article is about or a part of it.
TOPICS = frozenset(
    "alert consent discussion notice notification promotion reply response responses search subscription widget".split())
#: Those that mark what readers wrote, which is often longer than the article.
READERS = frozenset("comment comments disqus respond replies".split())
#: Words that add only place or shape to a name.
SHAPES = frozenset(
    "area bar block bottom box button buttons container content form group icons inner item items left links list main "
    "outer page panel posts primary right secondary section site slot top unit wrap wrapper".split())
GOOD_NAMES = frozenset("article body content entry main post story text".split())
#: Before such a word, a name tells what the page has, not what the element is.
ABOUT_LAYOUT = frozenset("has with no without".split())
#: An opening tag of the key ends an open element of the values.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
#: They hold lists, rows and cells of their own, which end nothing outside them.
NESTED = frozenset("ul ol menu dl table select".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote", "li", "td"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")


def names_of(tag: str, attributes: dict[str, str]) -> tuple[set[str], set[str]]:
    """The words in an element's class and id, and those that by themselves say it is no article.

    In ``search-trees`` or ``category-search`` another word gives the topic, and the id of a
    section is the anchor of its heading; neither says what the element is for."""
    found, sure = set(), set()
    classes, anchors = (attributes.get("class") or "").split(), (attributes.get("id") or "").split()
    section = tag == "section" or "section" in classes
    for i, name in enumerate(classes + anchors):
        parts = [p.lower() for p in NAME_PARTS.findall(name)]
        words = {p for before, p in zip(["", *parts], parts, strict=False) if before not in ABOUT_LAYOUT}
        found |= words
        if all(p in DROPPED_NAMES or p in SHAPES or p in GOOD_NAMES or p.isdigit() for p in parts):
            clear = words & DROPPED_NAMES - TOPICS
            sure |= clear & READERS if section and i >= len(classes) else clear
    return found, sure


class PageTree(HTMLParser):
    """Elements in page order with their parents, and the blocks of text between block-level tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.sure, self.hidden = ["html"], [-1], [set()], [set()], [False]
        self.open, self.count = [0], {}
        self.pieces: list[tuple[int, str]] = []
        self.blocks: list[list[tuple[int, str]]] = []

    def end_block(self):
        if self.pieces:
            self.blocks.append(self.pieces)
            self.pieces = []

    def close_through(self, tags, levels=None, within=frozenset()):
        """End the innermost open element of one of these tags, if any within that many levels.

        The search stops at an element of a tag in ``within``."""
        if not any(self.count.get(t) for t in tags):
            return
        for depth in range(len(self.open) - 1, max(0, len(self.open) - 1 - (levels or len(self.open))), -1):
            if self.tags[self.open[depth]] in tags:
                for node in self.open[depth:]:
                    self.count[self.tags[node]] -= 1
                del self.open[depth:]
                return
            if self.tags[self.open[depth]] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self.close_through(("p",))
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag in ENDS:
            self.close_through(ENDS[tag], levels=4, within=NESTED)
        attributes = dict(attrs)
        style = (attributes.get("style") or "").replace(" ", "").lower()
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        names, sure = names_of(tag, attributes)
        self.names.append(names)
        self.sure.append(sure)
        self.hidden.append("hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style
                           or (attributes.get("role") or "").lower() in DROPPED_ROLES)
        self.open.append(len(self.tags) - 1)
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.close_through((tag,))

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))


def left_out(page: PageTree, in_link: list[bool], by_name: bool) -> list[bool]:
    """For each element whether it or one around it is no part of an article.

    Names and the form tag never remove an article or main element, what holds one, or a
    heading. Nor do they remove half or more of the text outside links in the article or main
    element around them, or in a page without one, unless readers wrote it. A name that may be a topic removes only what is mostly links. Without ``by_name``,
    names and forms remove nothing."""
    n = len(page.tags)
    holds_article, in_article, around, out = [False] * n, [False] * n, [0] * n, [False] * n
    for i in range(1, n):
        up, tag = page.parents[i], page.tags[i]
        article = tag in ("article", "main") and not (by_name and page.sure[i] & READERS)
        in_article[i] = in_article[up] or article
        around[i] = i if article else around[up]
        while article and i >= 0 and not holds_article[i]:
            holds_article[i] = True
            i = page.parents[i]
    for i in range(1, n):
        out[i] = (out[page.parents[i]] or page.hidden[i] or page.tags[i] in DROPPED_TAGS
                  or page.tags[i] == "header" and not in_article[i] and not holds_article[i])
    if not by_name:
        return out

    plain, linked = [0] * n, [0] * n
    for pieces in page.blocks:
        for node, text in pieces:
            if not out[node]:
                (linked if in_link[node] else plain)[node] += len(text.strip())
    for i in range(n - 1, 0, -1):  # children come after their parents
        plain[page.parents[i]] += plain[i]
        linked[page.parents[i]] += linked[i]
    for i in range(1, n):
        sure, tag = page.sure[i], page.tags[i]
        if in_article[i]:
            sure = sure - {"header"}  # the head of the article itself
        if out[page.parents[i]]:
            out[i] = True
        elif not (holds_article[i] or tag in HEADINGS or tag in ("html", "body")):
            small = 2 * plain[i] < plain[around[i]] or not plain[i] or holds_article[0] and not in_article[i]
            out[i] = (out[i] or bool(sure & READERS) or small and (
                bool(sure) or tag == "form" or bool(page.names[i] & DROPPED_NAMES) and linked[i] > plain[i]))
    return out


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one to a line; empty if there is none."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    in_link = [False] * len(page.tags)
    for i in range(1, len(page.tags)):
        in_link[i] = page.tags[i] == "a" or in_link[page.parents[i]]
    return (best_text(page, in_link, left_out(page, in_link, by_name=True))
            or best_text(page, in_link, left_out(page, in_link, by_name=False)))


def best_text(page: PageTree, in_link: list[bool], out: list[bool]) -> str:
    """The blocks of the best container and what belongs to it, without the elements in ``out``."""
    n = len(page.tags)
    blocks = []  # (element that holds the block, text)
    points, chars, link_chars = [0.0] * n, [0] * n, [0] * n
    for pieces in page.blocks:
        kept = [(node, text) for node, text in pieces if not out[node]]
        text = " ".join("".join(t for _, t in kept).split())
        if not text:
            continue
        holder = kept[0][0]
        while page.tags[holder] in INLINE:
            holder = page.parents[holder]
        linked = min(len(text), sum(len(t.strip()) for node, t in kept if in_link[node]))
        blocks.append((holder, text))
        chars[holder] += len(text)
        link_chars[holder] += linked
        worth = (min(len(text) / 100, 3) + text.count(",")) * (1 - linked / len(text))
        at = page.parents[holder] if page.tags[holder] in PARAGRAPHS else holder
        for level in range(5):
            if at < 0:
                break
            points[at] += worth / (1, 2, 6, 9, 12)[level]
            at = page.parents[at]
    if not blocks:
        return ""
    for i in range(n - 1, 0, -1):  # children come after their parents
        chars[page.parents[i]] += chars[i]
        link_chars[page.parents[i]] += link_chars[i]

    def score(i):
        liked = page.tags[i] in ("article", "main") or bool(page.names[i] & GOOD_NAMES)
        return points[i] * (1 - link_chars[i] / max(1, chars[i])) * (1.5 if liked else 1)

    best = max(range(n), key=score)
    keep = {best}
    around = [best]
    while around[-1] > 0:
        around.append(page.parents[around[-1]])
    whole = [i for tag in ("article", "main") for i in around if page.tags[i] == tag]
    up = page.parents[best]
    if whole:
        keep = {whole[0]}
    elif best and page.tags[best] != "body":
        if link_chars[up] < 0.25 * chars[up]:
            keep = {up}
        else:
            limit = 0.2 * score(best)
            keep |= {i for i in range(1, n) if page.parents[i] == up and not out[i] and chars[i] and (
                page.tags[i] in HEADINGS or link_chars[i] < 0.25 * chars[i] or score(i) >= limit)}
    inside = [False] * n
    for i in range(n):
        inside[i] = i in keep or page.parents[i] >= 0 and inside[page.parents[i]]
    return "\n".join(text for holder, text in blocks if inside[holder])


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page, which replaces a column of that name.

    NULL and empty pages, and pages without an article, have an empty text."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.fillna("").map(main_text)

    return pages.withColumn(out_col, extract(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article on every page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
