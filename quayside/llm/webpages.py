"""Main text of web pages by composite text density.

Every element gets the density of its text: characters per tag, scaled down by how
much of both belongs to links. Prose has long runs of text under few tags, menus
and link lists do not. The element whose children's densities add up to most holds
the article's core. This density grows with an element's size, so what stands beside
the core is judged by the mean length of its text blocks instead: short sections of an
article have paragraphs as long as its long ones. A paragraph in an element around the
core is content at any length, like a short lead or a last line; only those that stand
directly in the page's body have to be long enough.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import corpus_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW_TEXT = set("script style noscript template iframe textarea svg title".split())
# Elements that start and end a block of text.
BLOCK = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
            "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Formatting says nothing about the layout, so its text counts as the surrounding element's.
FORMATTING = set("abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup "
                 "time tt u var wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE = set("p blockquote pre".split())
# Never part of an article.
NOISE = set("nav footer select button menu head".split())
# Not part of an article either, unless they hold most of the page's paragraphs.
WRAPPERS = set("aside form dialog".split())


def _named(words: str) -> re.Pattern:
    """Finds whole names of a class, id or role: one of ``words``, alone or in a usual compound like site-footer."""
    return re.compile(
        rf"(?<!\S)(?:(?:site|page|main|post|entry|left|right|top|bottom|google|social|cookie|user)[_-])*(?:{words})"
        r"(?:[_-](?:\d+|ads?|area|banner|bar|block|box|buttons?|consent|container|content|form|icons?|inner|items?|links?|"
        r"list|media|notice|posts?|section|share|signup|slot|stories|thread|unit|widget|wrap|wrapper))*(?!\S)", re.I)


# Texts of their own, which may be longer than the article.
NOISE_NAME = _named(r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|disqus|related|newsletter|subscribe")
WRAPPER_NAME = _named(r"banner|notice|sidebar|menu|navbar|breadcrumbs?|share|social|footer|masthead|popup|modal")
# Text of this length counts as a paragraph in any element.
PARAGRAPH = 80
# Blocks beside the article's core are content from this share of its mean block length on.
BLOCK_SHARE = 0.25
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Which open elements a new one closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    noise: bool = False
    wrapper: bool = False  # noise only as long as it doesn't hold most paragraphs
    parts: list = field(default_factory=list)  # texts and elements, in page order
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    blocks: int = 0
    heading_chars: int = 0

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]

    def own_chars(self) -> int:
        return sum(len(" ".join(p.split())) for p in self.parts if isinstance(p, str))

    def block_length(self) -> float:
        """Mean length of the text blocks, without links."""
        return (self.chars - self.link_chars) / max(1, self.blocks)


def parse(html: str) -> Element:
    """The page as a tree of elements; unclosed and stray tags are put up with."""
    root = Element("body")
    stack, at = [root], 0
    around: dict[str, list[list[Element]]] = {"main": [], "article": []}
    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].parts.append(unescape(html[at:found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        closed = CLOSES.get(tag) or ({"p"} if tag in BLOCK else ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closed:
                del stack[depth:]
                break
            if stack[depth].tag in BLOCK:
                break
        names = " ".join(a or b or c for a, b, c in NAME.findall(found[3]))
        page_header = tag == "header" and not any(e.tag in ("article", "main") for e in stack)
        noise = tag in NOISE or page_header or bool(names and NOISE_NAME.search(names))
        wrapper = not noise and (tag in WRAPPERS or bool(names and WRAPPER_NAME.search(names)))
        if tag in FORMATTING and not noise and not wrapper:
            stack[-1].parts.append(" " if tag == "br" else "")
            continue
        element = Element(tag, noise or wrapper, wrapper)
        stack[-1].parts.append(element)
        if tag in around:
            around[tag].append([*stack, element])
        if tag not in VOID and not found[0].endswith("/>"):
            stack.append(element)
    if at < len(html):
        stack[-1].parts.append(unescape(html[at:]))
    # Several articles can be comments or teasers, a single one is the page's.
    single = next((a[0] for a in around.values() if len(a) == 1), [])
    for element in single:
        element.noise = element.noise and element.tag in NOISE
    _keep_wrappers(root)
    return root


def _keep_wrappers(root: Element) -> None:
    """Elements that hold most of the page's paragraph text are no noise."""
    order, held = [root], {}
    for element in order:
        order.extend(c for c in element.children() if not c.noise or c.wrapper)
    for e in reversed(order):
        own = e.own_chars()
        held[id(e)] = own * (e.tag == "p" or own >= PARAGRAPH and e.tag != "a") + sum(held.get(id(c), 0) for c in e.children())
    for e in order:
        e.noise = e.noise and 2 * held[id(e)] <= held[id(root)]


def _in_order(root: Element) -> list[Element]:
    """All elements outside noise, parents before children."""
    order = [root]
    for element in order:
        order.extend(c for c in element.children() if not c.noise)
    return order


def measure(root: Element) -> list[Element]:
    """Set the counts and composite densities of all elements outside noise."""
    order = _in_order(root)
    for e in reversed(order):
        inner = [c for c in e.children() if not c.noise]
        own = e.own_chars()
        e.chars = own + sum(c.chars for c in inner)
        e.tags = len(inner) + sum(c.tags for c in inner)
        link = e.tag == "a"
        e.blocks = (own > 0 and not link) + sum(c.blocks for c in inner)
        e.heading_chars = e.chars if e.tag in HEADINGS else sum(c.heading_chars for c in inner)
        e.link_chars = e.chars if link else sum(c.link_chars for c in inner)
        e.link_tags = e.tags + 1 if link else sum(c.link_tags for c in inner)
    share = root.link_chars / max(1, root.chars)
    for e in order:
        tags, link_chars, link_tags = max(1, e.tags), max(1, e.link_chars), max(1, e.link_tags)
        base = math.log(e.chars / max(1, e.chars - e.link_chars) * e.link_chars + share * e.chars + math.e)
        adjusted = e.chars / link_chars * tags / link_tags
        e.density = e.chars / tags * max(0.0, math.log(adjusted) / base) if e.chars else 0.0
    return order


def _density_sum(element: Element) -> float:
    return sum(c.density for c in element.children() if not c.noise)


def content_elements(root: Element) -> tuple[set[int], set[int]]:
    """Identities of the elements whose whole text is content, and of those of which only their own text is."""
    order = measure(root)
    parent = {id(c): e for e in order for c in e.children()}
    best = max(order, key=_density_sum)
    path = [best]
    while path[-1] is not root:
        path.append(parent[id(path[-1])])
    threshold = BLOCK_SHARE * best.block_length()
    whole, own = {id(best)}, {id(e) for e in path if e is not root}
    if any(len(p.strip()) >= max(1, threshold) for p in root.parts if isinstance(p, str)):
        own.add(id(root))
    in_article = False
    for inner, element in reversed(list(zip(path, path[1:], strict=False))):
        in_article = in_article or element.tag in ("article", "main")
        # A heading belongs to what follows it.
        followed = before = False
        for c in reversed([c for c in element.children() if not c.noise and c.chars]):
            if c is inner:
                before = True
            elif c.heading_chars == c.chars:
                if before or followed or in_article:
                    whole.add(id(c))
            else:
                beside = c.tag in PROSE and element is not root
                dense = c.block_length() >= threshold or beside or in_article
                content = dense and 2 * c.link_chars < c.chars
                followed = content
                if content:
                    whole.add(id(c))
    return whole, own


def main_text(html: str | None) -> str:
    """Text blocks of the article, one to a line; empty if the page has none."""
    root = parse(html or "")
    whole, own = content_elements(root)
    blocks, current = [], []
    waiting: list[tuple[object, bool]] = [(root, False)]
    while waiting:
        part, inside = waiting.pop()
        if part is None:
            blocks.append(" ".join("".join(current).split()))
            current = []
        elif isinstance(part, str):
            if inside:
                current.append(part)
        elif not part.noise:
            inside = inside or id(part) in whole
            own_text = inside or id(part) in own
            edge = [(None, False)] if part.tag in BLOCK else []
            waiting += edge + [(p, own_text if isinstance(p, str) else inside) for p in reversed(part.parts)] + edge
    return "\n".join(b for b in blocks if b)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages(page_id, url, html)``; a null page counts as empty."""
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(corpus_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
