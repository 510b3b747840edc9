"""Main text of web pages, by the template that the pages of a host share.

Pages of one host come from one template, so its tags stand in all of them equally often. Tokens
(tags with their place in the page, and texts between tags) that share an occurrence vector over a
host's pages form a class; vectors are compared by a fingerprint that is added up page by page, so
that no host's pages have to be brought together. A class is valid if its tokens follow each other
in the same order each time, and is nested into the gap of another class that holds all of it. The
outermost class, with the nested ones that lay out a part of the page, is the page's frame; what it
leaves open are the slots. Frames are found on each page, as a host may have several kinds of pages.

The article is the slot with the most text outside links, with what else its container holds. Where
there are ``article`` or ``main`` elements, it is all of their slots that are not mostly links to
other pages of the host. Menus, forms, notices, comments and the like are left out wherever they
stand, and so is a container whose whole text the template repeats on every page; a heading that
stands over the page's own text stays. Hosts without a template go by their elements alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.files import saver
from reviewlens.sources.workspace import run_dir

#: Pages that a class needs, and the tags that one needs if fewer than ``SUPPORT`` of its host's pages have it.
LEAST_PAGES = 3
LEAST_TAGS = 4
SUPPORT = 0.9

#: Elements that hold no article text.
LEFT_OUT = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Words in an element's class, id or role that say the same.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MAIN = frozenset(["article", "main"])
#: Elements that lay out a page; two of them make a nested class a part of the frame.
LAYOUT = frozenset("article aside div footer header main nav section td".split())
#: Elements that end a block of text and begin another.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag is often left out, and the elements that end them.
_P_ENDS = BLOCKS - {"body", "tbody", "thead", "tfoot", "tr"}
IMPLIED_ENDS = {"p": _P_ENDS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def token(text: str) -> int:
    """A signed 64-bit name for a token."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


class _Element:
    __slots__ = ("inside", "left_out", "link", "main", "named", "path", "tag")

    def __init__(self, tag: str, path: str, parent: _Element | None, names: set[str]):
        self.tag, self.path = tag, path
        self.main = tag in MAIN or (parent is not None and parent.main)
        self.left_out = tag in LEFT_OUT or (tag == "header" and not self.main) or (parent is not None and parent.left_out)
        # An element that holds the article itself, say <div class="with-sidebar">, is not left out for its name.
        self.named = names & LEFT_OUT_NAMES and tag not in MAIN and tag not in ("html", "body")
        self.inside = parent
        self.link = False  # to a page of the same host


#: The host in an absolute address.
HOST = re.compile(r"\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\s]+)")


class Page(HTMLParser):
    """A page as ``tokens`` in order, and ``blocks`` of text: words, link characters, element, frame position, token.

    Links to other hosts than ``host`` are text like any other.
    """

    def __init__(self, html: str, host: str | None = None):
        super().__init__(convert_charrefs=True)
        self.host = host
        self.open: list[_Element] = []
        self.holders: set[int] = set()  # elements around an article
        self.tokens: list[int] = []
        self.layout: set[int] = set()  # tokens of elements that lay out the page
        self.blocks: list[tuple[list[str], int, _Element | None, int, int]] = []
        self.text: list[str] = []
        self.linked = self.links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            element = self.open[-1] if self.open else None
            while element is not None and element.tag not in BLOCKS and not element.left_out and element.inside is not None:
                element = element.inside
            name = token(" ".join(words))
            self.blocks.append((words, self.linked, element, len(self.tokens), name))
            self.tokens.append(name)
        self.text, self.linked = [], 0

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1].tag in BLOCKS or self.open[-1].tag in LEFT_OUT:
                self._end_block()
            self.tokens.append(token("/" + self.open[-1].path))
            self.links -= self.open[-1].link
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            above = self.open[depth].tag
            if tag in IMPLIED_ENDS.get(above, ()):
                self._close(depth)
            if above in ("ul", "ol", "dl", "table", "div", "article", "body"):
                break
        if tag in BLOCKS or tag in LEFT_OUT:
            self._end_block()
        if tag in VOID:
            self.text.append(" ")
            return
        own = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        names = {x for v in own.values() for x in v.lower().replace("-", " ").replace("_", " ").split()}
        parent = self.open[-1] if self.open else None
        path = f"{parent.path if parent else ''}>{tag}.{own.get('class', '')}"
        element = _Element(tag, path, parent, names)
        if tag in MAIN:
            self.holders.update(map(id, self.open))
        self.open.append(element)
        if tag == "a":
            leads_to = HOST.match((dict(attrs).get("href") or "").lower())
            element.link = leads_to is None or leads_to[1] == self.host
            self.links += element.link
        self.tokens.append(token(path))
        if tag in LAYOUT:
            self.layout.add(self.tokens[-1])

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self._close(depth)
                return
        if tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        self.text.append(" " if self.open and self.open[-1].tag in ("td", "th") and not self.text else "")
        self.text.append(data)
        if self.links:
            self.linked += len(data)

    @staticmethod
    def within(element: _Element | None, around: _Element) -> bool:
        while element is not None and element is not around:
            element = element.inside
        return element is around

    def left_out(self, element: _Element | None) -> bool:
        if element is not None and element.left_out:
            return True
        while element is not None:
            if element.named and id(element) not in self.holders:
                return True
            element = element.inside
        return False


def frame(classes: dict[int, int], page: Page) -> list[int]:
    """Where the tokens of the page's frame stand, in order.

    ``classes`` maps tokens to the fingerprint of their occurrence vectors. A class is valid on the
    page if its tokens come round in the same order each time; one is nested in another if a single
    gap between the other's tokens holds all of it.
    """
    found: dict[int, list[int]] = {}
    for at, name in enumerate(page.tokens):
        if name in classes:
            found.setdefault(classes[name], []).append(at)
    valid, once = {}, set()
    for key, places in found.items():
        names = [page.tokens[at] for at in places]
        distinct = len(set(names))
        if len(names) % distinct == 0 and names == names[:distinct] * (len(names) // distinct):
            valid[key] = places
            if len(names) == distinct:
                once.add(key)

    def nested(places: list[int], around: list[int]) -> bool:
        gap = bisect_left(around, places[0])
        return 0 < gap < len(around) and places[-1] < around[gap]

    outer = [key for key, places in valid.items() if not any(nested(places, around) for around in valid.values())]
    best = max(outer, key=lambda key: len(valid[key]), default=None)
    if best not in once:
        return []
    out = valid[best]
    for key in sorted(once - {best}, key=lambda key: (-len(valid[key]), valid[key])):
        if sum(page.tokens[at] in page.layout for at in valid[key]) >= 2 and nested(valid[key], out):
            out = sorted(out + valid[key])
    return out


def article(page: Page, blocks: list[tuple], places: list[int], marked: bool) -> list[tuple]:
    """The blocks in the article's slots; the frame's tokens stand at ``places``.

    ``marked`` says that an element marks all of ``blocks`` as the article's.
    """
    prose: Counter[int] = Counter()
    links: Counter[int] = Counter()
    slots = np.searchsorted(places, [b[3] for b in blocks]).tolist()
    for slot, (words, linked, *_) in zip(slots, blocks, strict=True):
        prose[slot] += max(sum(map(len, words)) - linked, 0)
        links[slot] += linked
    best = max(prose, key=prose.get, default=None)
    chosen = {best} | {s for s, b in zip(slots, blocks, strict=True) if b[2] is not None and b[2].tag == "h1"}
    if marked:
        chosen |= {s for s in prose if prose[s] >= links[s]}
        return [b for s, b in zip(slots, blocks, strict=True) if s in chosen]
    longest = max((b for s, b in zip(slots, blocks, strict=True) if s == best), key=lambda b: len(b[0]), default=None)
    around = longest and longest[2] and longest[2].inside
    if around is not None and around.tag in ("html", "body"):
        around = None  # no element of its own holds the article
    return [b for s, b in zip(slots, blocks, strict=True) if s in chosen or (around and page.within(b[2], around))]


def without_fixed(blocks: list[tuple], fixed: set[int]) -> list[tuple]:
    """The blocks but for those in containers that hold nothing but ``fixed`` texts."""
    holders = set()
    for block in blocks:
        element = block[2] if block[4] not in fixed else None
        while element is not None and id(element) not in holders:
            holders.add(id(element))
            element = element.inside

    def own(element: _Element | None) -> bool:
        while element is not None and element.tag not in LAYOUT:
            element = element.inside
        return element is None or id(element) in holders

    return [b for b in blocks if b[4] not in fixed or own(b[2])]


def main_text(html: str | None, classes: dict[int, int], fixed: set[int], host: str | None = None) -> str:
    """The article of a page, one block to a line; ``classes`` are its host's (see ``frame``), ``fixed`` the template's texts."""
    if not html:
        return ""
    page = Page(html, host)
    kept = [b for b in page.blocks if not page.left_out(b[2])]
    inside = [b for b in kept if b[2] is not None and b[2].main]
    kept = inside or kept
    places = frame(classes, page)
    if places:
        kept = article(page, kept, places, bool(inside))
    # Pages that are copies of each other have all of their text in common: then none of it is the template's.
    own = without_fixed(kept, fixed)
    if sum(len(b[0]) for b in own) > sum(len(b[0]) for b in kept) / 2:
        kept = own
    return "\n".join(" ".join(b[0]) for b in kept)


def templates(pages: DataFrame, save) -> DataFrame:
    """Per host with enough pages: its classes, each with its vector, its tags and the texts that belong to the template."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = {}
            for host, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page, key = Page(html), token(url or "") + token(html)
                texts = {b[4] for b in page.blocks}
                for name, n in [*Counter(page.tokens).items(), (0, 1)]:  # 0 stands for the page itself
                    entry = found.setdefault((host, name), [0, 0, int(name in texts)])
                    entry[0] += 1
                    entry[1] ^= xxhash.xxh64_intdigest(f"{key} {n}")
            if found:
                hosts, names = zip(*found, strict=True)
                n, vectors, texts = (np.array(x, np.uint64) for x in zip(*found.values(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hosts), pa.array(names, pa.int64()), pa.array(n.astype(np.int64)), pa.array(vectors.view(np.int64)), pa.array(texts.astype(bool))],
                    ["host", "token", "pages", "vector", "is_text"],
                )

    counts = save(pages.select("host", "url", "html").where("html IS NOT NULL AND host IS NOT NULL").mapInArrow(
        count, "host string, token long, pages long, vector long, is_text boolean"), "counts")
    tokens = counts.groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.bool_or("is_text").alias("is_text")).where(F.col("pages") >= LEAST_PAGES)
    sizes = tokens.where("token = 0").select("host", F.col("pages").alias("all"))
    classes = tokens.where("token <> 0").groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.collect_list(F.when(~F.col("is_text"), F.col("token"))).alias("tags"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    # Texts that come and go without any tags are the pages' own, however many repeat them.
    shown = classes.join(sizes, "host").where((F.size("tags") >= LEAST_TAGS) | (F.col("pages") >= SUPPORT * F.col("all")))
    return shown.groupBy("host").agg(F.collect_list(F.struct("vector", "tags", "texts")).alias("classes"))


def extract(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its characters) of every row of ``pages`` (with ``html``).

    Blocks of the article stand in page order, one to a line, each with single spaces. Null and
    empty pages, and pages without an article, have an empty text. Pages without a host in their
    URL, and hosts with fewer than three pages, have no template and go by their elements alone.
    Each row counts for itself; other columns are ignored. Counts are kept in ``folder``, by default
    a new one under the shared folder.
    """
    spark = pages.sparkSession
    save = saver(spark, folder or run_dir(spark, "pages"))
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    hosted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str | None, tuple[dict[int, int], set[int]]] = {}
            texts = []
            for k, (html, host) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                if host not in known:
                    classes = batch.column(4)[k].as_py() or []
                    known[host] = {name: c["vector"] for c in classes for name in c["tags"]}, {name for c in classes for name in c["texts"]}
                texts.append(main_text(html, *known[host], host))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = hosted.join(save(templates(hosted, save), "templates"), "host", "left")
    return joined.select("page_id", "url", "html", "host", "classes").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page in ``pages``."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
