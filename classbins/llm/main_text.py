"""Extracts the main text of web pages with wrappers inferred from pages of one host.

A wrapper is a union-free expression over a page's blocks: aligning the block streams of two pages
of a host turns blocks that only one has into optional ones, and differing texts into slots. Texts
that stay the same on all these pages are then looked for on every other page of the host. Those
that hardly any page lacks belong to the template and are no main text, nor is anything in menus,
forms, adverts and the like.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.execution import broadcast_if_small, materialize

SAMPLE_PAGES = 8
LEAST_PAGES = 4
SENT_BYTES = 64 << 20  # most that the wrappers of all hosts may take to be sent to every executor
MOST_WITHOUT = 0.01  # share of a host's pages, such as error pages, that may lack a template text
# elements that hold no main text, and words that name such places in class and id attributes
ASIDE = {"head", "title", "nav", "footer", "aside", "form", "button", "select", "textarea", "script", "style", "noscript", "template", "svg", "iframe", "dialog"}
NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar newsletter notice popup promo related share sidebar social sponsored subscribe".split())
CONTAINERS = {"html", "body", "main", "article", "section", "header", "div", "ul", "ol", "dl", "table", "tbody", "thead", "tr", "blockquote", "figure", "details"} | ASIDE
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "hr", "figcaption", "summary", "address", "caption"}

Block = tuple[str, str, bool, bool]
Wrapper = list[tuple[str, str | None, bool]]


class _Blocks(HTMLParser):
    """Collects (path, text, in a place without main text, in the article) of every block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.leaf, self.parts, self.blocks = "", [], []

    def finish(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, aside, article = self.open[-1]
            self.blocks.append((f"{path}/{self.leaf}", text, aside, article))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self.finish()
        self.leaf = tag
        if tag in CONTAINERS:
            _, path, aside, article = self.open[-1]
            name = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
            aside = aside or tag in ASIDE or (tag == "header" and not article) or not NAMES.isdisjoint(re.split(r"[^a-z]+", name))
            self.open.append((tag, f"{path}/{tag}.{name}"[-300:], aside, article or tag in ("article", "main")))
            self.leaf = ""

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS:
            return
        self.finish()
        self.leaf = ""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks


def _numbered(keys: list) -> list:
    """Each key with the number of equal keys before it."""
    seen: Counter = Counter()
    out = []
    for key in keys:
        out.append((key, seen[key]))
        seen[key] += 1
    return out


def _matched(left: list, right: list, unique: bool) -> list[tuple[int, int]]:
    """The longest rising sequence of places with equal keys; the n-th of equal keys meets the n-th."""
    if unique:
        once = {k for k, n in Counter(left).items() if n == 1} & {k for k, n in Counter(right).items() if n == 1}
    places = {key: j for j, key in enumerate(_numbered(right)) if not unique or key[0] in once}
    pairs = [(i, places[key]) for i, key in enumerate(_numbered(left)) if key in places]
    ends, heads, before = [], [], []  # last place and pair of the best sequence of each length
    for n, (_, j) in enumerate(pairs):
        length = bisect_left(ends, j)
        before.append(heads[length - 1] if length else -1)
        ends[length:length + 1], heads[length:length + 1] = [j], [n]
    out, n = [], heads[-1] if heads else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def generalised(wrapper: Wrapper, page: Wrapper, step: int = 0) -> Wrapper:
    """The wrapper that also matches ``page``: (path, text or None for a slot, optional).

    Equal blocks that are unique on both sides are matched first, then other equal blocks between
    them, then blocks with one path, so the cost hardly exceeds the length of the pages.
    """
    if step == 3 or not wrapper or not page:
        return [(path, text, True) for path, text, _ in wrapper + page]
    width = 1 if step == 2 else 2
    out: Wrapper = []
    i = j = 0
    for a, b in _matched([w[:width] for w in wrapper], [p[:width] for p in page], step == 0):
        path, text, optional = wrapper[a]
        out += generalised(wrapper[i:a], page[j:b], step + 1)
        out.append((path, text if text == page[b][1] else None, optional))
        i, j = a + 1, b + 1
    return out + generalised(wrapper[i:], page[j:], step + 1)


def _infer(key: tuple, pages: pa.Table) -> pa.Table:
    wrapper: Wrapper | None = None
    for html in pages["html"].to_pylist():
        page = [(path, text, False) for path, text, _, _ in page_blocks(html)]
        wrapper = page if wrapper is None else generalised(wrapper, page)
    fixed = sorted({f"{path}\n{text}" for path, text, optional in wrapper or [] if text is not None and not optional})
    return pa.table({"host": pa.array([key[0].as_py()], pa.string()), "fixed": pa.array([fixed], pa.list_(pa.string()))})


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main text of each page in parts, the place in ``fixed`` of parts that may be template (else -1), and the places the page lacks."""
    for batch in batches:
        parts, items, lacking = [], [], []
        for html, fixed in zip(batch["html"], batch["fixed"], strict=True):
            places = {key: n for n, key in enumerate(fixed.as_py() or ())}
            blocks = page_blocks(html.as_py())
            lacking.append(sorted(set(places.values()) - {places.get(f"{path}\n{text}") for path, text, _, _ in blocks}))
            blocks = [b for b in blocks if not b[2]]
            if any(b[3] for b in blocks):
                blocks = [b for b in blocks if b[3]]
            parts.append([text for _, text, _, _ in blocks])
            items.append([places.get(f"{path}\n{text}", -1) for path, text, _, _ in blocks])
        found = [pa.array(parts, pa.list_(pa.string())), pa.array(items, pa.list_(pa.int32())), pa.array(lacking, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("page_id", "url", "host", "content")], *found], ["page_id", "url", "host", "content", "parts", "items", "lacking"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; NULL and empty pages have an empty text.

    A host's wrapper is inferred from ``SAMPLE_PAGES`` different pages, drawn by a hash. Its fixed
    texts are removed unless more than ``MOST_WITHOUT`` of all different pages lack them. Hosts with
    fewer than ``LEAST_PAGES``, and pages without a host, are read without a template.
    """
    rows = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)).alias("host"))
    drawn = rows.where("host != '' and html != ''").select("host", F.xxhash64("html").alias("content")).distinct()
    order = Window.partitionBy("host").orderBy("content")
    drawn = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_PAGES)
    enough = drawn.groupBy("host").agg(F.collect_list("content").alias("contents")).where(F.size("contents") >= LEAST_PAGES)
    enough = broadcast_if_small(materialize(enough))
    sample = rows.join(enough, "host").where(F.array_contains("contents", F.xxhash64("html"))).select("host", "html").distinct()
    wrappers = materialize(sample.groupBy("host").applyInArrow(_infer, "host string, fixed array<string>")).where(F.size("fixed") > 0)
    size = wrappers.agg(F.sum(F.octet_length("host") + F.octet_length(F.array_join("fixed", "")) + 16 * F.size("fixed"))).first()[0]
    if (size or 0) <= SENT_BYTES:
        wrappers = F.broadcast(wrappers)
    content = F.when(F.col("html") != "", F.xxhash64("html")).alias("content")
    pages = rows.join(wrappers, "host", "left").select("page_id", "url", "host", content, "html", "fixed")
    pages = materialize(pages.mapInArrow(_read, "page_id long, url string, host string, content long, parts array<string>, items array<int>, lacking array<int>"))
    known = pages.where("content is not null")
    sizes = known.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    without = known.select("host", "content", F.explode("lacking").alias("item")).distinct().groupBy("host", "item").agg(F.count("*").alias("without"))
    refuted = without.join(sizes, "host").where(F.col("without") > MOST_WITHOUT * F.col("pages")).groupBy("host").agg(F.collect_set("item").alias("refuted"))
    kept = F.zip_with("parts", "items", lambda part, item: F.when((item < 0) | F.coalesce(F.array_contains("refuted", item), F.lit(False)), part))
    return pages.join(broadcast_if_small(refuted), "host", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
