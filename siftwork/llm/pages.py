"""Main text of web pages, without the text that each host repeats."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.common import literal_table, read, settled
from siftwork.llm.words import window_codes, word_codes

#: Pages of a host that one task holds, and that share one suffix array.
HOST_PAGES = 2000
#: Hosts with more than this share of all pages may be split, so no more of them are ever listed.
LARGE_HOSTS = 100_000

#: Stands between blocks of text. Python counts it as white space, so no word contains it.
BREAK = "\x1e"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never shown as text, or is furniture wherever it stands.
HIDDEN = frozenset("head script style noscript template title svg iframe object".split())
FURNITURE = frozenset("nav footer aside button select textarea dialog menu".split())
MAIN = frozenset(("article", "main"))
#: Words in class, id or role that name furniture.
NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice "
    "sidebar comment comments disqus newsletter subscribe signup related share social breadcrumb "
    "breadcrumbs menu nav navbar navigation footer popup modal masthead complementary "
    "contentinfo search".split())
#: Words that make a name tell how an element looks at the moment, not what it is.
STATES = frozenset("has with without no is open opened closed enabled disabled".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
#: What surrounds the outermost elements.
OUTSIDE = ("", False, False, 0, False)
#: Text with this share of the page's is more than a few words beside a wrapper.
WRAPPED = 0.25


class PageText(HTMLParser):
    """Splits a page's text into the marked article and everything else.

    Menus, footers and the like are always furniture. Forms, and elements that their names make
    furniture, may also wrap the whole page. So text is kept by the number of such elements around it, and
    the least wrapped article counts, unless much text stands outside its wrappers.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # tag, never shown, furniture, wrappers, article
        self.open: list[tuple[str, bool, bool, int, bool]] = []
        self.count: Counter[str] = Counter()
        self.texts: list[tuple[str, bool, int, bool]] = []
        self.articles: Counter[int] = Counter()
        self.feed(html)
        self.close()
        shown = [(t, wraps, article) for t, furniture, wraps, article in self.texts if not furniture]
        sizes: Counter[int] = Counter()
        for text, wraps, _ in shown:
            sizes[wraps] += len(text.strip())
        level = next((w for w in sorted(sizes | self.articles) if self.articles[w] or (
            sizes[w] and sizes[w] >= WRAPPED * sizes.total())), 0)
        self.marked = self.articles[level] > 0
        chosen = lambda wraps, article: wraps == level and (article or not self.marked)
        self.main = [t for t, wraps, article in shown if chosen(wraps, article)] if self.marked else []
        self.rest = [t for t, furniture, wraps, article in self.texts
                     if (not furniture and chosen(wraps, article)) != self.marked]

    def _close(self, at: int) -> None:
        for tag, *_ in self.open[at:]:
            self.count[tag] -= 1
        del self.open[at:]

    def _put(self, text: str) -> None:
        _, hidden, furniture, wraps, article = self.open[-1] if self.open else OUTSIDE
        if not hidden:
            self.texts.append((text, furniture, wraps, article))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._put(BREAK)
        # end tags of paragraphs and items may be missing
        ended = "li" if tag == "li" else "p" if tag in ENDS_PARAGRAPH else None
        if ended and self.count[ended]:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == ended:
                    self._close(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag in VOID:
            return
        _, hidden, furniture, wraps, article = self.open[-1] if self.open else OUTSIDE
        if tag in MAIN:
            article = True
        elif tag == "form" or tag not in ("html", "body") and _named(attrs):
            wraps += 1
        # a header inside the article holds its headline
        furniture = furniture or tag in FURNITURE or tag == "header" and not article
        if tag in MAIN and not furniture and not hidden:
            self.articles[wraps] += 1
        self.open.append((tag, hidden or tag in HIDDEN, furniture, wraps, article))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._put(BREAK)

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            self._close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))
        if tag not in INLINE:
            self._put(BREAK)

    def handle_data(self, data: str) -> None:
        self._put(data)

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as ``<![if x]>`` are comments to browsers."""
        return self.parse_bogus_comment(i)


def _named(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names furniture, and not just a state such as has-sidebar."""
    names = (re.split(r"[_-]+", name) for key, value in attrs if key in ("class", "id", "role") and value
             for name in value.lower().split())
    return any(not NAMES.isdisjoint(words) and STATES.isdisjoint(words) for words in names)


def suffix_ranks(rank: np.ndarray, page: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all suffixes of the joined pages by their first ``run`` tokens, and whether that many follow.

    ``rank`` numbers the tokens and ``page`` their pages, which lie one after another. The length
    compared doubles with every sort, until equal runs have equal ranks. Suffixes that already differ
    from all others are not sorted again; they have ranks from the number of tokens on.
    """
    size, ends = len(rank), np.searchsorted(page, page, "right")
    rank, at, reach = rank.copy(), np.arange(size), 1
    while True:
        alone = np.bincount(rank[at], minlength=1)[rank[at]] == 1
        rank[at[alone]] = size + at[alone]
        at = at[~alone]
        if reach >= run:
            return rank, np.arange(size) + run <= ends
        step = min(reach, run - reach)
        fits = at + reach + step <= ends[at]
        short, at = at[~fits], at[fits]
        both = np.unique(rank[at] * (2 * size) + rank[at + step], return_inverse=True)[1]
        rank[short], rank[at] = size + short, both
        reach += step


def _pages_with(rank: np.ndarray, page: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each suffix, how many distinct pages have an equal run at one of the places ``among`` all."""
    pages = page.max(initial=0) + 1
    seen = np.unique(rank[among] * pages + page[among]) // pages
    return np.bincount(seen, minlength=rank.max(initial=0) + 1)[rank]


def sharing_pages(pages: list[list[str]], run: int) -> np.ndarray:
    """For each token of the joined pages, how many distinct pages have the run of ``run`` tokens
    that starts there; 0 where the page ends sooner."""
    page = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    if not len(page):
        return np.zeros(0, int)
    tokens = np.array([t for p in pages for t in p], dtype=object).astype(str)
    rank, whole = suffix_ranks(np.unique(tokens, return_inverse=True)[1], page, run)
    return np.where(whole, _pages_with(rank, page, whole), 0)


def _code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _blocks(text: str) -> list[str]:
    return [" ".join(b.split()) for b in text.split(BREAK) if b.strip()]


def _parse(html: str | None) -> tuple[PageText, list[str], list[str]]:
    """A page with the blocks of its marked article, and all others."""
    page = PageText(html or "")
    return page, _blocks("".join(page.main)), _blocks("".join(page.rest))


def _page_code(main: list[str], rest: list[str]) -> int:
    return _code(BREAK.join([" ".join(main), *rest]))


def _outline(batches):
    """Codes of each page, its marked article and the blocks around it."""
    for batch in batches:
        rows = []
        for html in batch["html"].to_pylist():
            page, main, rest = _parse(html)
            rows.append((_page_code(main, rest), _code(" ".join(main)) if page.marked else None,
                         [_code(b) for b in rest], [b.count(" ") + 1 for b in rest]))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch["host"], batch["part"], *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
            ["host", "part", "page", "article", "blocks", "words"])


def _split(batches):
    """The text of each page that may be its main text, and what surrounds a marked article."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        rows = []
        for html in batch["html"].to_pylist():
            page, main, rest = _parse(html)
            text, around = (main, rest) if page.marked else (rest, [])
            rows.append((page.marked, _page_code(main, rest), squeeze(BREAK.join(text).encode()),
                         squeeze(BREAK.join(around).encode()) if around else None))
        kinds = (pa.bool_(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("page_id", "url", "host", "part")),
             *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
            ["page_id", "url", "host", "part", "marked", "page", "text", "around"])


_RUNS = "host string, code bigint, plain bigint, inside bigint, outside bigint"


def _shared_runs(run: int):
    """Runs within blocks that several of the chosen pages have: on how many without a marked article, inside
    how many marked articles, and around how many."""
    def find(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        wanted = set(chosen["page"].to_pylist()) if chosen.num_rows else set()
        texts, kinds = [], []
        for page, marked, text, around in zip(*(rows[c].to_pylist() for c in (
                "page", "marked", "text", "around"))) if wanted else ():
            if page in wanted:
                wanted.remove(page)
                for kind, part in ((int(marked), text), (2, around)):
                    if part:
                        texts.append(expand(part).decode().replace(BREAK, f" {BREAK} ") + f" {BREAK}")
                        kinds.append(kind)
        codes, starts, _ = word_codes(pa.array([BREAK, *texts], pa.string()))
        edges, codes, sizes = codes[1:] == codes[0], codes[1:], np.diff(starts)[1:]
        host = rows["host"][0].as_py() if rows.num_rows else None
        found, on = np.empty(0, np.uint64), np.empty((3, 0), np.int64)
        if len(codes) >= run:
            rank = np.unique(codes, return_inverse=True)[1]
            rank[edges] = len(rank) + np.flatnonzero(edges)  # all different, so no run crosses one
            page = np.repeat(np.arange(len(sizes)), sizes)
            rank, whole = suffix_ranks(rank, page, run)
            at = np.flatnonzero(whole & (rank < len(rank)))
            kind = np.array(kinds)[page[at]]
            on = np.stack([_pages_with(rank[at], page[at], kind == k) for k in range(3)])
            several = np.flatnonzero((on[0] > 1) | (on[1] > 0) & (on[2] > 0))
            if len(several):
                found, first = np.unique(window_codes(codes, run)[at[several]], return_index=True)
            on = on[:, several[first] if len(several) else several].astype(np.int64)
        return pa.table({"host": pa.array([host] * len(found), pa.string()), "code": found.view(np.int64),
                         "plain": on[0], "inside": on[1], "outside": on[2]})
    return find


def _cut(run: int):
    """Texts without the blocks and runs whose codes are listed for pages of their kind."""
    def without(texts: list[str], listed: np.ndarray) -> list[str]:
        gone, pages = set(listed.tolist()), []
        for text in texts:
            pages.append([t for block in text.split(BREAK) if _code(block) not in gone
                          for t in (*block.split(), BREAK)])
        tokens = [t for p in pages for t in p]
        codes, _, _ = word_codes(pa.array(tokens, pa.string()))
        at = np.flatnonzero(np.isin(window_codes(codes, run), listed.view(np.uint64)))
        edge = np.zeros(len(tokens) + 1, int)
        edge[at] += 1
        edge[at + run] -= 1
        common = np.split(np.cumsum(edge[:-1]) > 0, np.cumsum([len(p) for p in pages], dtype=int)[:-1])
        return [" ".join(t for t, c in zip(p, cut) if not c and t != BREAK) for p, cut in zip(pages, common)]

    def keep(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        texts = [expand(t).decode() for t in rows["text"].to_pylist()] if rows.num_rows else []
        marked = rows["marked"].to_numpy() if texts else np.empty(0, bool)
        for kind in (False, True):
            codes = repeated.filter(pc.equal(repeated["marked"], kind))["code"].to_numpy() if repeated.num_rows else ()
            own = np.flatnonzero(marked == kind).tolist()
            if len(codes) and own:
                for i, text in zip(own, without([texts[i] for i in own], codes)):
                    texts[i] = text
        return pa.table({"page_id": rows["page_id"], "url": rows["url"],
                         "text": pa.array([t.replace(BREAK, " ") for t in texts], pa.string())})
    return keep


def _articles(seen: DataFrame) -> DataFrame:
    """What each page is about, so that copies of an article count once: its marked article, or
    else the block that tells it best from the host's other pages, long and on few of them."""
    pages = seen.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    shown = seen.groupBy("host", "block").agg(F.count("*").alias("on"))
    telling = F.struct(F.col("words") * F.log(F.col("pages") / F.col("on")), "words", "block")
    return (seen.join(shown, ["host", "block"]).join(pages, "host").groupBy("host", "page")
            .agg(F.max("article").alias("article"), F.max(telling)["block"].alias("block"))
            .select("host", "page", F.coalesce("article", "block").alias("about"),
                    F.col("article").isNull().alias("plain")))


def main_text(pages: DataFrame, run: int = 30, share: float = 0.02) -> DataFrame:
    """The article of each page as plain text.

    ``pages`` has ``page_id``, ``url`` and ``html``. Scripts, menus, headers, footers, sidebars,
    notices, adverts, forms and reader comments go, by their markup and because the host repeats
    them. Suffix arrays over the pages of each host find runs of at least ``run`` words that
    several pages share within a block. Text is repeated if it stands beside at least three
    different articles of the host and the given share of them, counted over the whole host.

    On a page that marks its article, a repeated run goes if it stands inside that many marked articles and
    also around that many: a notice that only some pages mark as one. The rest of the article stays,
    even where other pages repeat it. On any other page, all repeated runs go, and so do repeated
    blocks (paragraphs, items, headings) of any length. Copies of an article count once, so they stay,
    unless each copy has a block of its own that tells more than the article's longest.

    Returns ``page_id``, ``url``, ``text`` (character references decoded, white space
    folded to single spaces, empty if none) and ``n_chars``. Null pages are empty, pages with
    no host in their address form one host, repeated rows stay. Other columns are ignored. Pages are
    parsed twice, which takes less disk than to keep their texts.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/]*://([^/?#]*)", 1), F.lit("")))
    page_type = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    counts = pages.groupBy("host").count()
    most = max(HOST_PAGES, (counts.agg(F.sum("count")).first()[0] or 0) // LARGE_HOSTS)
    large = literal_table(pages.sparkSession, (
        {"of": r["host"], "groups": math.ceil(r["count"] / most)}
        for r in counts.where(F.col("count") > most).collect()), "of string, groups int")
    sized = lambda rows: rows.join(F.broadcast(large), rows["host"] == large["of"], "left").drop("of").fillna(
        1, ["groups"])
    placed = sized(pages).withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "groups").cast("long"))

    outlines = settled(placed.select("host", "part", "html").mapInArrow(
        _outline, "host string, part bigint, page bigint, article bigint, blocks array<bigint>, words array<int>"))
    plain = outlines.where("article is null").select("host").distinct()
    seen = settled(outlines.join(plain, "host", "left_semi")
                   .select("host", "page", "article", F.inline(F.arrays_zip("blocks", "words")))
                   .withColumnRenamed("blocks", "block").distinct())
    about = settled(_articles(seen))
    subjects = settled(
        outlines.where("article is not null or size(blocks) > 0").groupBy("host", "page")
        .agg(F.min("part").alias("part"), F.max("article").alias("article"))
        .join(about.select("host", "page", "about"), ["host", "page"], "left")
        .groupBy("host", F.coalesce("article", "about").alias("about"))
        .agg(F.min(F.struct("part", "page")).alias("first"), F.max(F.col("article").isNull()).alias("plain")))
    articles = subjects.groupBy("host").agg(F.count("*").alias("all"), F.count_if("plain").alias("unmarked"))
    enough = lambda on, n: F.col(on) >= F.greatest(F.lit(3), F.col(n) * share)
    blocks = (seen.join(about, ["host", "page"]).groupBy("host", "block")
              .agg(F.count_distinct("about").alias("on"))
              .join(articles, "host").where(enough("on", "all"))
              .select("host", F.col("block").alias("code"), F.lit(False).alias("marked")))

    texts = placed.select("page_id", "url", "host", "part", "html").mapInArrow(
        _split, f"page_id {page_type}, url string, host string, part bigint, marked boolean, page bigint, "
                "text binary, around binary")
    chosen = subjects.select(F.col("host").alias("site"), "first.part", "first.page")
    runs = (texts.groupBy("host", "part").cogroup(chosen.groupBy("site", "part"))
            .applyInArrow(_shared_runs(run), _RUNS).groupBy("host", "code")
            .agg(*(F.sum(c).alias(c) for c in ("plain", "inside", "outside"))).join(articles, "host")
            .select("host", "code", F.explode(F.array_compact(F.array(
                F.when(enough("plain", "unmarked"), F.lit(False)),
                F.when(enough("inside", "all") & enough("outside", "all"), F.lit(True))))).alias("marked")))
    repeated = sized(blocks.union(runs)).select(
        F.col("host").alias("site"), "code", "marked",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups").cast("long") - 1)).alias("share"))
    return (texts.groupBy("host", "part").cogroup(repeated.groupBy("site", "share"))
            .applyInArrow(_cut(run), f"page_id {page_type}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_text(read(spark, base, "pages"))
