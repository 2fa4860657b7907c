"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree: elements on the same path of tag
names, classes and ids are one node.  A node whose look (the order of its
child elements) and content hardly vary over the host's pages is template and
carries little importance; a node that differs from page to page is content.
Importance is the larger of the two normalised entropies, which one imagined
page of its own kind keeps high where a host has few pages.  Pages of a host
with the same text in the same places are one page here, however often they
are stored, and a branch is template only where the text around it varies: on
pages without an article that is the body.  Pages without a host have no site
that they could share a template with.

Entropy cannot tell a menu with changing links from an article, so the markup
weighs in: elements that HTML or their class names mark as navigation, header,
footer, sidebar, notice, advert, form or comments have no importance, and
``article`` or ``main`` elements, where a page has them, hold all of it.
Inside them a branch goes only if it has a class or id of its own and repeats
while the text of the article varies.

Text is returned as blocks in page order, one line each, with character
references decoded and white space within a block reduced to one space.  Pages
without content, empty and NULL pages give the empty string.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.llm.frames import stored, text_batches
from pixaudit.llm.url_filter import url_host

# A quote opens a value only after an equals sign; anywhere else it is a character like others.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|[^>])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed".split())
# Elements that begin and end a line of text.
BLOCK = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
                  "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody "
                  "td tfoot th thead tr ul".split())
# Elements that an opening tag of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Elements that never hold article text.
NOISE_TAGS = frozenset("aside audio button canvas dialog embed footer form head iframe menu nav noscript object script select "
                       "style svg template textarea title video".split())
# Words in class names, ids and roles of page furniture.
NOISE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
                        "contentinfo cookie cookies disqus footer form header menu nav navbar navigation newsletter notice "
                        "popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar "
                        "widget".split())
IN_ARTICLE = NOISE_WORDS - {"header"}  # an article has a header of its own
LOW = 0.26  # importance under which a branch is template
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    path: str  # tags, classes and ids from the root
    noise: bool
    main: bool
    named: bool
    around: str  # path of the article, or else the body, that the element belongs to
    children: list[str] = field(default_factory=list)
    text: list[int] = field(default_factory=list)  # hashes of the blocks inside, without furniture


def _is_noise(tag: str, names: str, in_article: bool) -> bool:
    if tag in NOISE_TAGS or tag == "header" and not in_article:
        return True
    words = IN_ARTICLE if in_article else NOISE_WORDS
    return tag not in ("html", "body", "article", "main") and not words.isdisjoint(re.split(r"[^a-z]+", names.lower()))


def parse(page: str) -> tuple[list[tuple[str, list[Element]]], list[Element]]:
    """The text blocks of a page, each with the elements around it, and all elements in page order.

    The first element is the page itself.  Class names make furniture of no
    element that holds the page's only articles.
    """
    blocks, elements = _parse(page)
    articles = [e for e in elements if e.tag in ("article", "main")]
    if articles and all(e.noise for e in articles):
        holders = frozenset(e.path for e in elements if e.noise and any(a.path.startswith(e.path + "/") for a in articles))
        blocks, elements = _parse(page, holders)
    return blocks, elements


def _parse(page: str, holders: frozenset[str] = frozenset()) -> tuple[list[tuple[str, list[Element]]], list[Element]]:
    """As :func:`parse`; the elements on the paths ``holders`` are furniture only by their tag."""
    root = Element("", "", False, False, False, "")
    stack, elements, blocks = [root], [root], []
    parts: list[str] = []

    def flush() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, stack[:]))
            if not stack[-1].noise:
                for e in stack:
                    e.text.append(zlib.crc32(text.encode()))

    at, size = 0, len(page)
    while at < size:
        m = TOKEN.search(page, at)
        parts.append(page[at:m.start() if m else size])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCK:
            flush()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            level = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if level:
                if tag in NOISE_TAGS:
                    flush()
                del stack[level:]
            continue
        closes = {"p"} if tag in BLOCK else set()
        closes = closes | SIBLINGS.get(tag, set())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in closes:
                del stack[i:]
                break
            if stack[i].tag in BLOCK and stack[i].tag not in SIBLINGS.get(tag, ()):
                break
        stack[-1].children.append(tag)
        if tag in VOID:
            continue
        if tag in NOISE_TAGS:
            flush()
        names = " ".join(sorted((a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(m[3]))) if m[3].strip() else ""
        parent = stack[-1]
        main = parent.main or tag in ("article", "main") or names == "main"
        path = f"{parent.path}/{tag}.{names}"
        around = path if tag in ("html", "body") and not main or main and not parent.main else parent.around
        noise = parent.noise or _is_noise(tag, "" if path in holders else names, parent.main)
        element = Element(tag, path, noise, main, bool(names), around)
        elements.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif not m[3].rstrip().endswith("/") or tag in BLOCK:
            stack.append(element)
    flush()
    return blocks, elements


def main_text(page: str, template: frozenset[str] | set[str] = frozenset()) -> str:
    """The text of ``page`` outside furniture and outside the branches in ``template``."""
    blocks, _ = parse(page)
    kept = [(text, around) for text, around in blocks
            if not around[-1].noise and not any(e.path in template and e.main == around[-1].main for e in around)]
    if any(around[-1].main for _, around in kept):
        kept = [(text, around) for text, around in kept if around[-1].main]
    return "\n".join(text for text, _ in kept)


def _nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every page and style tree node: its look and its content.

    ``copy`` is the same for pages with the same text in the same places.
    """
    for frame in frames:
        rows = []
        for host, page in zip(frame["host"], frame["page"]):
            looks: dict[str, list] = {}
            contents: dict[str, list] = {}
            branches: dict[str, Element] = {}
            blocks, elements = parse(page)
            seen = repr([(around[-1].path, text) for text, around in blocks if not around[-1].noise]).encode()
            copy = int.from_bytes(hashlib.blake2b(seen, digest_size=8).digest(), "little", signed=True)
            for e in elements:
                # Plain elements inside an article are its text and never template.
                if not e.noise and (e.named or e.tag in ("article", "main") or not e.main):
                    looks.setdefault(e.path, []).append(tuple(e.children))
                    contents.setdefault(e.path, []).append(tuple(e.text))
                    branches[e.path] = e
            rows += [(host, copy, path, e.around, e.main, e.named, zlib.crc32(repr(looks[path]).encode()),
                      zlib.crc32(repr(contents[path]).encode())) for path, e in branches.items()]
        yield pd.DataFrame(rows, columns=["host", "copy", "path", "around", "main", "named", "look", "content"])


def template_branches(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the paths of the host's style tree with low importance.

    ``pages`` has the columns ``host`` and ``page``.
    """
    node = ["host", "path", "around", "main", "named"]
    nodes = (pages.where("host <> ''")
             .mapInPandas(_nodes, "host string, copy long, path string, around string, main boolean, named boolean, look long, content long")
             .groupBy(*node, "copy").agg(F.min("look").alias("look"), F.min("content").alias("content")))
    # One row per node, kind and value, so that a host with many pages is counted where its pages lie.
    seen = (nodes.select(*node, F.explode(F.array(F.struct(F.lit("look").alias("kind"), F.col("look").alias("value")),
                                                  F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")))).alias("x"))
            .groupBy(*node, "x.kind", "x.value").agg(F.count("*").alias("n")))
    # One imagined page unlike all others stands for what was not seen, so that few pages are weak evidence.
    n, pages_of = F.col("n"), F.sum("n") + 1
    entropy = (F.log(pages_of) - F.sum(n * F.log(n)) / pages_of) / F.log(pages_of)
    by_kind = seen.groupBy(*node, "kind").agg(entropy.alias("entropy"))
    importance = stored(by_kind.groupBy(*node).agg(F.max("entropy").alias("importance"),
                                                   F.max(F.when(F.col("kind") == "content", F.col("entropy"))).alias("variety")), "branches")
    varied = importance.where((F.col("path") == F.col("around")) & (F.col("variety") >= 2 * LOW)).select("host", "around")
    low = (importance.where(F.col("importance") < LOW).where("named or not main")
           .join(varied, ["host", "around"], "left_semi"))
    return low.groupBy("host").agg(F.collect_set("path").alias("template"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points)."""
    rows = text_batches(pages).select(F.col(id_col), F.col(url_col), url_host(F.col(url_col)).alias("host"),
                        F.coalesce(html_col, F.lit("")).alias("page"))
    template = template_branches(rows.select("host", "page"))

    @F.pandas_udf("string")
    def text(page: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(t) if t is not None else frozenset()) for p, t in zip(page, template)], dtype=object)

    return (rows.join(template, "host", "left").select(id_col, url_col, text("page", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
