"""Main text of web pages, by a path that the pages of a host agree on.

Each page's containers are scored by the running text that stands in them. The best one is widened
to the article around it, so that a title or lead outside the body's own container is kept. Pages
then vote for its generalised path, written as tags and classes without digits. The
host's winning path is where every page of that host is read again, so a page on which an
advert outweighs a short article is still read at the right place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import for_python, stored

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a block of text of their own and end an open paragraph. All others stay
#: within a line of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu "
             "nav ol optgroup option p pre search section summary table tbody td tfoot th thead title tr ul".split())
#: What an opening tag ends besides a paragraph.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold the main text.
OUTSIDE = set("nav footer aside form script style noscript template iframe button select "
              "textarea svg canvas object dialog head menu".split())
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
MARKS = set("ad ads advert adverts advertisement advertising adslot banner sponsor sponsored promo "
            "promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead "
            "topbar comment comments commentlist disqus reply replies respond cookie cookies consent "
            "gdpr notice notices alert popup modal overlay share sharing social related recommended "
            "newsletter subscribe subscription signup login widget toolbar pagination pager skip "
            "complementary contentinfo search dialog".split())
#: Elements that can hold an article.
CONTAINERS = set("article body center div main section td".split())
#: Elements that hold sentences and titles.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements and marks of the frame around all pages of a site; what has one in it is no article.
FRAME = set("nav footer header aside navbar navigation menu sidebar masthead topbar contentinfo".split())


#: A name such as has-sidebar tells what an element has beside or in it, not what it is.
BESIDE = re.compile(r"(?<![\w-])(?:has|with|no|without)[-_][\w-]+", re.IGNORECASE)


@lru_cache(4096)
def mark_words(names: str) -> frozenset[str]:
    """The words of ``MARKS`` in class names and the like, whether joined by dashes or adBanner."""
    names = re.sub("([a-z])([A-Z])", r"\1 \2", BESIDE.sub(" ", names))
    return frozenset(MARKS.intersection(re.findall("[a-z]+", names.lower())))


class Node:
    """An open or closed element. All that is asked of its ancestors is handed down to it, so that
    no step takes longer the deeper a page is nested.

    ``holder`` is the nearest container, the element itself or one around it, and ``block`` the
    nearest block. ``path`` stands for the tags and classes of all containers down to ``holder``.
    ``linked`` and ``prose`` tell whether a link, or an element for sentences, stands between.
    """

    __slots__ = ("tag", "path", "outside", "parent", "article", "block", "holder", "linked", "prose", "score", "frames")

    def __init__(self, tag: str, classes: str, outside: bool, parent: "Node | None"):
        self.tag, self.outside, self.parent, self.score = tag, outside, parent, 0.0
        self.frames = False     # whether a part of the site's frame stands directly in it
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.block = self if parent is None or tag in BLOCKS else parent.block
        container = parent is None or tag in CONTAINERS
        self.holder = self if container else parent.holder
        self.path = "" if parent is None else parent.path
        if container and parent:
            kinds = ".".join(re.sub(r"\d+", "", c) for c in classes.lower().split())
            self.path = xxhash.xxh3_64_hexdigest(f"{parent.path}/{tag}.{kinds}")
        self.linked = not container and (tag == "a" or parent.linked)
        self.prose = not container and (tag in PROSE or parent.prose)


class PageReader(HTMLParser):
    """Collects (text, node, starts a new block) for all text that is not outside the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = self.root = Node("", "", False, None)
        self.open: Counter[str] = Counter()
        self.texts: list[tuple[str, Node, bool]] = []
        self.containers: list[Node] = []
        self.fresh = True

    def leave(self, node: Node) -> None:
        """Close ``node`` and all that is open in it."""
        while self.node is not node.parent:
            self.open[self.node.tag] -= 1
            self.node = self.node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            ends = SELF_CLOSING.get(tag, ())
            while self.node.block.tag == "p" or self.node.block.tag in ends:
                self.leave(self.node.block)
        self.fresh |= tag in BLOCKS or tag == "br"
        if tag in VOID:
            return
        words, hidden, classes = frozenset(), False, ""
        if attrs:
            given = {k: v or "" for k, v in attrs}
            classes = given.get("class", "")
            words = mark_words(" ".join([classes, given.get("id", ""), given.get("role", "")]))
            hidden = "hidden" in given or "display:none" in given.get("style", "").replace(" ", "").lower()
        outside = (self.node.outside or tag in OUTSIDE or hidden or (tag == "header" and not self.node.article)
                   or (tag not in ("html", "body", "article", "main") and bool(words)))
        if outside and not FRAME.isdisjoint({tag, *words}):
            self.node.frames = True
        self.node = Node(tag, classes, outside, self.node)
        self.open[tag] += 1
        if tag in CONTAINERS and not outside:
            self.containers.append(self.node)

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag in BLOCKS
        if self.open[tag]:
            node = self.node
            while node.tag != tag:
                node = node.parent
            self.leave(node)

    def handle_data(self, data: str) -> None:
        if not self.node.outside and data:
            self.texts.append((data, self.node, self.fresh))
            self.fresh = False

    def unknown_decl(self, data: str) -> None:
        """Marked sections that HTML does not know are skipped."""


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    for text, node, _ in reader.texts:
        size = len(text.strip())
        linked, weight, holder = node.linked, 1.0, node.holder
        while holder.parent and weight > 0.2:   # the nearest container gains most, the next ones less
            holder.score += 0 if linked else size * weight
            weight /= 2
            linked |= holder.parent.linked
            holder = holder.parent.holder
    return reader


def _found_from(nodes: dict[Node, tuple], holder: Node, step: Callable[[Node, tuple], tuple]) -> tuple:
    """The entry of ``holder`` in ``nodes``; a missing one is made from that of the container around
    it. Every container is looked at once, however many texts ask."""
    way = []
    while holder not in nodes:
        way.append(holder)
        holder = holder.parent.holder
    found = nodes[holder]
    for holder in reversed(way):
        found = nodes[holder] = step(holder, found)
    return found


def widened(reader: PageReader, node: Node, sections: bool) -> Node:
    """The article or main element around ``node``; without one, the largest container around it
    that adds running text at every step.

    What a container adds is its text besides that of the smaller one, less links and other text.
    Text in a container of its own is running text only with ``sections``, and only if it is prose
    and the larger container is not the frame of a site.
    """
    around = [node]
    while around[-1].parent.holder.parent:
        around.append(around[-1].parent.holder)
    for tag in ("article", "main"):
        named = [n for n in around if n.tag == tag]
        if named:
            return named[-1]
    # for a container: the first one of ``around`` that it is in, and whether a link, prose or
    # another container stands between
    places = {n: (i, False, False, False) for i, n in enumerate(around)} | {reader.root: (None, False, False, False)}
    step = lambda c, up: (up[0], up[1] or c.parent.linked, up[2] or c.parent.prose, True)
    adds: list[int | None] = [None] * len(around)
    for text, inner, _ in reader.texts:
        size = len(text.strip())
        level, linked, prose, apart = _found_from(places, inner.holder, step)
        if size and level is not None:
            prose |= inner.prose
            running = not (linked or inner.linked) and (not apart or (sections and prose and not around[level].frames))
            adds[level] = (adds[level] or 0) + (size if running else -size)
    for outer, more in zip(around[1:], adds[1:]):
        if more is not None:
            if more <= 0:
                break
            node = outer
    return node


def best_path(reader: PageReader) -> str | None:
    """The path of the container with most running text of its own, widened; the first one if tied."""
    best = max(reader.containers, key=lambda n: n.score, default=None)
    return widened(reader, best, True).path if best is not None and best.score > 0 else None


def text_at(reader: PageReader, path: str | None) -> str:
    """All text in containers with that path, and titles and leads right beside them; with none of
    them, in the page's best container."""
    known = next((n for n in reader.containers if n.path == path), None)
    path = best_path(reader) if known is None else widened(reader, known, False).path
    within = {reader.root: (path is None,)}
    parts = []
    for text, node, fresh in reader.texts:
        if _found_from(within, node.holder, lambda c, up: (up[0] or c.path == path,))[0]:
            parts.append(" " + text if fresh else text)
    return " ".join("".join(parts).split())


def host(url: Column) -> Column:
    """The host in a URL, in lower case and without a leading www; empty if there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)
    return F.coalesce(found, F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of a host find best."""
    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return pd.Series([best_path(read_page(h)) for h in html], dtype=object)

    votes = (for_python(pages).select(host(F.col("url")).alias("host"), vote("html").alias("path"))
             .where("path IS NOT NULL").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("host").orderBy(F.desc("n"), "path")
    return (votes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == 1)
            .select("host", "path"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add text, the main text of column html, read at the path that the host's pages agree on.

    Character references are decoded, white space becomes one space, and blocks are joined by a
    space in page order. Nothing in the chosen container is dropped but menus, adverts, forms,
    notices, comments and the like. A null page gives an empty text; pages without a readable URL
    vote together. An earlier column text is replaced, the others are kept.
    """
    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([text_at(read_page(h), p) for h, p in zip(html, path)], dtype=object)

    # stored, their size is known, and Spark need not move the pages if the hosts are few
    paths = stored(host_paths(pages)).select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    kept = [c for c in pages.columns if c != "text"]
    return (pages.withColumn("_host", host(F.col("url"))).join(paths, "_host", "left")
            .select(*kept, read("html", "_path").alias("text")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").alias("n_chars"))
