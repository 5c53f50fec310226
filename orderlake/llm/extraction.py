"""Main text of web pages, found by what their sites repeat.

The pages of a host are merged into a site style tree.  Its nodes are the
containers of text, named by the tags and classes on the way to them.  For each
node the tree knows how many pages have it, how its layout varies and on how
many pages each of its texts stands.  A node is important if its texts differ
from page to page, measured by their entropy over the pages; menus, notices
and footers say the same everywhere and fall below the limit.  Containers whose
tag or class names such a part have no importance at all, which also serves
hosts with few pages.  Unimportant branches are cut from every page, except
inside article and main elements.  Pages of a host with the same text count once,
so that an article isn't taken for a notice because it was fetched many times.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import SENT_IDS, stored
from orderlake.llm.urls import host_and_path
from orderlake.llm.words import blocks

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: Elements without text of the article.
ASIDE_TAGS = frozenset(
    """aside button canvas dialog footer form head iframe menu nav noscript object script search select style svg
    template textarea""".split()
)
#: Parts of class names and ids that name menus, notices, adverts and comments.
ASIDE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted related
    replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Those of them whose article elements are comments or teasers, never the page's own article.
OTHER_ARTICLES = ASIDE_NAMES - frozenset(
    """banner breadcrumb breadcrumbs footer menu modal nav navbar navigation notice share sharing sidebar social toolbar
    widget""".split()
)
#: Parts of class names that tell what a container has or lacks, as in has-sidebar, not what it is.
DESCRIBING = frozenset("has no with without layout".split())

#: Start tags that end an open element, as HTML lets authors leave out end tags.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Nodes below this importance are cut, if so many pages of the host have them.
LEAST_IMPORTANCE, LEAST_PAGES = 0.4, 10

#: Characters from which an article in a container such as a sidebar is more than a teaser.
TEASER = 200

#: Share of the texts, against the layout, in a node's importance.
TEXT_SHARE = 0.9


@lru_cache(10_000)
def _names(label: str, whole: bool) -> frozenset[str]:
    """The parts of all class names and ids that tell what a container is; with `whole`, the names as they are."""
    parts = [{name} if whole else set(re.split(r"[_-]+", name)) for name in label.split()]
    return frozenset().union(*(p for p in parts if not p & DESCRIBING))


class _Page(HTMLParser):
    """Reads a page into blocks of text, each with its node and the number of its article element, 0 outside.

    Elements set aside give no text, also those within a line.  A container may
    be set aside by its name alone though it wraps the whole page, so article
    elements inside it count again, as `wrapped`.
    """

    BY_NAME, SURELY = 1, 2

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, str]] = []
        self.articles = 0
        self.wrapped: set[int] = set()
        self.layout: dict[int, list[str]] = {}
        self.open: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # tag, node, in an article, aside
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where tags are in `open`
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            # Text belongs to the container of its paragraph or heading.
            _, node, article, _ = self.open[-1]
            self.blocks.append((node, article, text))
        self.text = []

    def leave(self, place: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self.open[place:]):
            self.end_block()
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def last(self, tags: Iterable[str], within: Iterable[str] = ()) -> int:
        """The place of the innermost of these open elements, if none of `within` is further in; else 0."""
        place, places = 0, self.places
        for tag in tags:
            if tag in places and (own := places[tag]) and own[-1] > place:
                place = own[-1]
        if place and any(tag in places and (own := places[tag]) and own[-1] > place for tag in within):
            return 0
        return place

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and tag != "head" and (place := self.last(("head",))):
            self.leave(place)
        if tag in BLOCKS:
            self.end_block()
            if place := self.last(("p",), ("td", "th", "button", "object")):
                self.leave(place)
        if tag in ENDED_BY and (place := self.last(ENDED_BY[tag], ("ul", "ol", "dl", "table"))):
            self.leave(place)
        if tag in VOID:
            self.text.append(" ")
            return
        named = dict(attributes)
        label = f"{named.get('class') or ''} {named.get('id') or ''}".lower() if attributes else ""
        _, node, article, aside = self.open[-1]
        main = tag in ("article", "main")
        whole = main or tag in ("html", "body")
        names = _names(label, whole)
        if main and not article:
            self.articles += 1
            article = self.articles
            if aside == self.BY_NAME:
                self.wrapped.add(article)
        if main and aside == self.BY_NAME:
            aside = 0
        if tag in ASIDE_TAGS or "hidden" in named or names & OTHER_ARTICLES or (not article and tag == "header"):
            aside = self.SURELY
        elif names & ASIDE_NAMES or (not article and "header" in names):
            aside = max(aside, self.BY_NAME)
        if tag in BLOCKS:
            self.layout.setdefault(node, []).append(tag)
            if tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                node = xxhash.xxh64_intdigest(f"{node} {tag} {' '.join(sorted(label.split()))}") >> 1
        self.places[tag].append(len(self.open))
        self.open.append((tag, node, article, aside))

    def handle_endtag(self, tag: str) -> None:
        if place := self.last((tag,)):
            self.leave(place)
        elif tag in BLOCKS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.text.append(data)


def main_text(html: str, cut: set[int] = frozenset()) -> str:
    """The page's blocks joined by line breaks, without branches set aside and the nodes in `cut` outside articles.

    Of a page with article elements only what is inside counts, unless more
    text stands outside.  Beside other articles, a short one in a container
    whose name sets it aside is a teaser and goes.
    """
    page = _Page(html)
    found = [(article, text) for node, article, text in page.blocks if article or node not in cut]
    size = Counter()
    for article, text in found:
        size[article] += len(text)
    teasers = {a for a in page.wrapped if size[a] < TEASER} if size.keys() - page.wrapped - {0} else set()
    own = sum(n for article, n in size.items() if article and article not in teasers)
    left_out = teasers | ({0} if own >= size[0] else set())
    return "\n".join(text for article, text in found if article not in left_out)


def _site_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Layout and texts of each node per host and page; `page` is a hash of all the page's text."""
    for batch in blocks(batches, "html"):
        found = set()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = _Page(html)
            texts = [(node, text) for node, _, text in page.blocks]
            content = xxhash.xxh64_intdigest("\n".join(text for _, text in texts)) >> 1
            features = {(node, "text", xxhash.xxh64_intdigest(text) >> 1) for node, text in texts}
            nodes = {node for node, _ in texts}
            features |= {(node, "layout", xxhash.xxh64_intdigest(" ".join(page.layout.get(node, []))) >> 1) for node in nodes}
            found.update((host, content, *feature) for feature in features)
        rows = list(zip(*found, strict=True)) if found else [[]] * 5
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, kinds)], ["host", "page", "node", "kind", "feature"])


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Nodes of each `host` that say little, from the `html` of all its pages."""
    found = pages.mapInArrow(_site_features, "host string, page long, node long, kind string, feature long")
    # Copies of a page may have nodes of other names or layouts; the page counts once for each.
    features = found.distinct().groupBy("host", "node", "kind", "feature").agg(F.count("*").alias("n"))
    # A page has one layout of a node, so these add up to the pages that have it.
    layouts = F.sum(F.when(F.col("kind") == "layout", F.col("n")))
    is_text = F.col("kind") == "text"
    sums = features.groupBy("host", "node").agg(
        layouts.alias("pages"),
        F.sum(F.when(~is_text, F.col("n") * F.log("n"))).alias("layout"),
        F.avg(F.when(is_text, F.log("n"))).alias("text"),
    )
    size = F.log("pages")
    varied = 1 - F.col("layout") / F.col("pages") / size
    importance = (1 - TEXT_SHARE) * varied + TEXT_SHARE * (1 - F.col("text") / size)
    return sums.where(F.col("pages") >= LEAST_PAGES).where(importance < LEAST_IMPORTANCE).select("host", "node")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "html"):
        texts = [main_text(html, set(cut or ())) for html, cut in zip(batch["html"].to_pylist(), batch["cut"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main `text` of every page, with its `page_id` and `url`.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks stand on lines of their own in page order.  Null and
    empty pages have an empty text.  Pages without a host form one site.
    Repeated rows are pages of their own.
    """
    host, _ = host_and_path(F.col("url"))
    located = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    cut = stored(unimportant_nodes(located.select("host", "html")).groupBy("host").agg(F.collect_set("node").alias("cut")), "site-tree")
    # One short row per host with something to cut; sent to all tasks while they are few.
    if cut.count() <= SENT_IDS // 10:
        cut = F.broadcast(cut)
    kind = pages.schema["page_id"].dataType.simpleString()
    joined = located.join(cut, "host", "left").select("page_id", "url", "html", "cut")
    return joined.mapInArrow(_extract, f"page_id {kind}, url string, text string")
