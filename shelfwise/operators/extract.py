"""Listings from stored HTML list pages: parse once, then page totals, stop rules and items.

Parsing is the one step Spark cannot express: each page is parsed with Python's
standard ``html.parser`` inside ``mapInPandas`` (Arrow batches on the executors) into
one summary row per page and one row of raw field texts per list item. Everything
after that (choosing the latest fetch, page totals, stop rules, number cleaning and
defaults) is plain DataFrame work, and only parsed rows, never the HTML, are shuffled.

The parser builds a small element tree and recovers from broken markup the way HTML
parsers do for lists: a new ``li`` closes an open ``li`` of the same list, an end tag
closes every element opened after its start tag, and stray end tags are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import clean as C
from shelfwise.session import materialize
from shelfwise.operators.ordering import number_rows

# HTML elements that never have content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
_SKIP_TEXT = {"script", "style"}
# Elements whose content may be no markup; where it ends is for the standard parser to say.
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript",
                  "plaintext", "xmp", "svg", "math"}

# Text and the tag after it, as pages write nearly all tags: attributes have values in double quotes.
_USUAL_TAG = re.compile(r"""
    (?P<text>[^<]*)<(?:
        /(?P<closed>[a-zA-Z][a-zA-Z0-9]*)[ \t\r\n]*
      | (?P<opened>[a-zA-Z][a-zA-Z0-9]*)
        (?P<attributes>(?:[ \t\r\n]+[a-zA-Z][a-zA-Z0-9_:-]*="[^"]*")*)
        [ \t\r\n]*(?P<empty>/?)
    )>""", re.VERBOSE)
_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9_:-]*)="([^"]*)"')

_NO_CLASSES: frozenset[str] = frozenset()

Selector = tuple[str, set[str]]  # a tag and the classes it must carry


@dataclass(frozen=True)
class Layout:
    """Where a shop's list pages hold their items: those of one design of the site.

    Items are the li children of the ul with id ``list_id``; their attribute ``number`` is
    the product number. Each field is an element, and if given one that must enclose it.
    """

    name: str
    list_id: str
    number: str
    fields: dict[str, tuple[Selector | None, Selector]]
    pager: Selector
    pager_end: Selector
    pager_link: Selector


SHOP_LAYOUT = Layout(
    name="shop", list_id="yesBestList", number="data-goods-no",
    fields={
        "rank": (None, ("em", {"ico", "rank"})),
        "title": (None, ("a", {"gd_name"})),
        "subtitle": (None, ("span", {"gd_nameE"})),
        "author": (None, ("span", {"info_auth"})),
        "publisher": (None, ("span", {"info_pub"})),
        "pub_date": (None, ("span", {"info_date"})),
        "sale_price": (("strong", {"txt_num"}), ("em", {"yes_b"})),
        "list_price": (("span", {"txt_num", "dash"}), ("em", {"yes_m"})),
        "points": (None, ("span", {"yPoint"})),
        "sale_index": (None, ("span", {"saleNum"})),
        "rating": (("span", {"rating_grade"}), ("em", {"yes_b"})),
        "review_count": (("span", {"rating_rvCount"}), ("em", {"txC_blue"})),
    },
    pager=("div", {"yesUI_pagen"}), pager_end=("a", {"bgYUI", "end"}), pager_link=("a", {"num"}))


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent", "item")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset(attrs["class"].split()) if "class" in attrs else _NO_CLASSES
        self.children: list[Node | str] = []
        self.parent = parent
        # The closest li around this element.
        self.item: Node | None = parent if parent is None or parent.tag == "li" else parent.item

    def matches(self, sel: Selector) -> bool:
        return self.tag == sel[0] and sel[1] <= self.classes

    def has_ancestor(self, sel: Selector) -> bool:
        p = self.parent
        while p is not None:
            if p.matches(sel):
                return True
            p = p.parent
        return False

    def item_of(self, lst: Node) -> Node | None:
        """The li child of ``lst`` that this element stands in."""
        li = self.item
        while li is not None and li.parent is not lst:
            li = li.item
        return li

    def text(self) -> str:
        out: list[str] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                out.append(c)
            elif c.tag not in _SKIP_TEXT:
                stack.extend(reversed(c.children))
        return "".join(out)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page and lists its elements by tag, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]
        self.by_tag: defaultdict[str, list[Node]] = defaultdict(list)

    def add(self, tag: str, attrs: list[tuple[str, str | None]]) -> Node:
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        self.by_tag[tag].append(node)
        return node

    def select(self, sel: Selector, inside: Selector | None = None) -> Iterator[Node]:
        """Elements that match ``sel``, if given only those within one that matches ``inside``."""
        return (n for n in self.by_tag[sel[0]] if n.matches(sel) and (inside is None or n.has_ancestor(inside)))

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    del self.stack[i:]
                    break
                if t in ("ul", "ol"):
                    break
        node = self.add(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_starttag(self, i: int) -> int:
        """Read the usual tags from here on, and the text between them, with one expression each.

        The standard parser takes several steps for every tag. It still reads all other markup.
        """
        end = i
        while usual := _USUAL_TAG.match(self.rawdata, end):
            text, closed, opened, attributes, empty = usual.groups()
            if opened and opened.lower() in _RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if closed:
                self.handle_endtag(closed.lower())
            else:
                attrs = [(name.lower(), unescape(value)) for name, value in _ATTRIBUTE.findall(attributes)]
                (self.handle_startendtag if empty else self.handle_starttag)(opened.lower(), attrs)
            end = usual.end()
        return end if end > i else super().parse_starttag(i)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section the parser cannot read, so that the page's items survive."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)


def _read_list(page: TreeBuilder, layout: Layout) -> tuple[int, int, list[dict]]:
    """How well ``layout`` fits (0: not at all), the size of its list, and the raw item fields."""
    lst = next((n for n in page.by_tag["ul"] if n.attrs.get("id") == layout.list_id), None)
    if lst is None:
        return 0, 0, []
    lis = [c for c in lst.children if isinstance(c, Node) and c.tag == "li"]
    items = {li: {"item_no": no, "goods_no": (li.attrs.get(layout.number) or "").strip(), **dict.fromkeys(layout.fields)}
             for no, li in enumerate(lis, start=1)}
    fit = sum(layout.number in li.attrs for li in lis) if lis else 1
    for field, (anc, sel) in layout.fields.items():
        for hit in page.select(sel, anc):
            item = items.get(hit.item_of(lst))
            if item is not None and item[field] is None:
                item[field] = hit.text().strip()
                fit += 1
    return fit, len(lis), list(items.values())


def parse_page(html: str, layouts: Sequence[Layout] = (SHOP_LAYOUT,)) -> tuple[dict, list[dict]]:
    """Page summary (layout, list size, pager end title and link texts) and raw item fields.

    Of several layouts the one that finds most fields is used, of equal ones the first. A page
    that fits none has no items and no layout.
    """
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    found = [_read_list(builder, layout) for layout in layouts]
    best = max(range(len(layouts)), key=lambda k: found[k][0])
    layout, (fit, n_li, items) = layouts[best], found[best]
    end = next(builder.select(layout.pager_end, layout.pager), None)
    end_title = end.attrs.get("title") or None if end is not None else None
    links = [n.text().strip() for n in builder.select(layout.pager_link, layout.pager)]
    page = {"layout": layout.name if fit else None, "n_li": n_li, "end_title": end_title, "page_links": links}
    return page, items if fit else []


RAW_ITEM_FIELDS = list(SHOP_LAYOUT.fields)

PARSED_SCHEMA = T.StructType(
    [T.StructField("crawl_id", T.StringType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampType()), T.StructField("item_no", T.IntegerType()),
     T.StructField("n_li", T.IntegerType()), T.StructField("end_title", T.StringType()),
     T.StructField("page_links", T.ArrayType(T.StringType())), T.StructField("layout", T.StringType()),
     T.StructField("goods_no", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in RAW_ITEM_FIELDS])


_NO_ITEM = {f: None for f in ["goods_no"] + RAW_ITEM_FIELDS}
_NO_PAGE = {"n_li": None, "end_title": None, "page_links": None, "layout": None}


#: Parsed rows that a worker gathers before it hands them on, whatever the number of pages it was given.
PORTION_ROWS = 2000


def _parse_batches(layouts: Sequence[Layout]):
    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[f.name for f in PARSED_SCHEMA.fields])
        for name in ("page_no", "item_no", "n_li"):
            out[name] = out[name].astype("Int32")
        return out

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows: list[dict] = []
            for crawl_id, page_no, fetched_at, html in zip(
                    pdf["crawl_id"], pdf["page_no"], pdf["fetched_at"], pdf["html"]):
                page, items = parse_page(html, layouts)
                base = {"crawl_id": crawl_id, "page_no": page_no, "fetched_at": fetched_at}
                rows.append({**base, **_NO_ITEM, "item_no": 0, **page})
                for it in items:
                    rows.append({**base, **_NO_PAGE, **it})
                if len(rows) >= PORTION_ROWS:
                    yield frame(rows)
                    rows = []
            if rows:
                yield frame(rows)
    return parse


def parse_raw(pages: DataFrame, layouts: Sequence[Layout] = (SHOP_LAYOUT,)) -> DataFrame:
    """Parse every fetched page with HTML: item_no 0 rows summarise a page, others are items."""
    fetched = pages.where(F.col("html").isNotNull()).select("crawl_id", "page_no", "fetched_at", "html")
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if fetched.rdd.getNumPartitions() < cores:
        # Few input splits (small or few files): spread the pages over the cores once,
        # since parsing costs far more than moving the page text.
        fetched = fetched.repartition(cores)
    return fetched.mapInPandas(_parse_batches(layouts), PARSED_SCHEMA)


def latest_fetch(parsed: DataFrame) -> DataFrame:
    """Keep only the latest fetch of each (crawl_id, page_no); exact copies count once."""
    # One pass over the parsed rows: a join with an aggregate of them would parse twice.
    page = Window.partitionBy("crawl_id", "page_no")
    return (parsed.withColumn("_latest", F.max("fetched_at").over(page))
            .where(F.col("fetched_at") == F.col("_latest")).drop("_latest")
            .dropDuplicates(["crawl_id", "page_no", "item_no"]))


def parse_pages(pages: DataFrame, layouts: Sequence[Layout] = (SHOP_LAYOUT,)) -> DataFrame:
    """Parse every fetched page once and keep the latest fetch of each page.

    The latest fetch is chosen after parsing, so the HTML itself is never shuffled. The
    result is checkpointed because page totals, stop rules and items all read it.
    """
    return materialize(latest_fetch(parse_raw(pages, layouts)))


def unread_pages(parsed: DataFrame) -> DataFrame:
    """Pages with HTML that no layout fits."""
    return parsed.where((F.col("item_no") == 0) & F.col("layout").isNull()).select("crawl_id", "page_no", "fetched_at")


def page_totals(parsed: DataFrame) -> DataFrame:
    """Page total of each crawl from its page 1 pager (see ``parse_page``)."""
    p1 = parsed.where((F.col("item_no") == 0) & (F.col("page_no") == 1))

    def as_int(c):
        return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("int"))

    from_links = F.array_max(F.filter(F.transform("page_links", as_int), lambda x: x.isNotNull()))
    total = F.when(F.col("end_title").isNotNull(), F.coalesce(as_int(F.col("end_title")), F.lit(1))) \
        .otherwise(F.coalesce(from_links, F.lit(1)))
    return p1.select("crawl_id", total.cast("int").alias("total_pages"))


def extract_items(parsed: DataFrame) -> DataFrame:
    """Valid items of all parsed pages with cleaned numbers and defaults."""
    raw = parsed.where((F.col("item_no") > 0) & (F.length("goods_no") > 0) & F.col("title").isNotNull())
    sale = C.clean_int("sale_price")
    return raw.select(
        "crawl_id", "page_no", "item_no",
        C.clean_int("rank").try_cast("int").alias("rank"),
        "goods_no", "title",
        F.coalesce("subtitle", F.lit("")).alias("subtitle"),
        C.clean_author(F.coalesce("author", F.lit(""))).alias("author"),
        F.coalesce("publisher", F.lit("")).alias("publisher"),
        F.coalesce("pub_date", F.lit("")).alias("pub_date"),
        sale.alias("sale_price"),
        F.when(F.col("list_price").isNull(), sale).otherwise(C.clean_int("list_price")).alias("list_price"),
        C.clean_int("points").alias("points"),
        C.clean_int("sale_index").alias("sale_index"),
        C.clean_float("rating").alias("rating"),
        C.clean_int("review_count").alias("review_count"),
    )


def select_pages(parsed: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Kept pages of each crawl with their count of kept items, by the crawler's stop rules.

    Pages 1..total with HTML count; pages from the first empty one (no li) onward are
    dropped; a crawl whose page 1 is missing, empty or without a valid item gives
    nothing.
    """
    items = items if items is not None else extract_items(parsed)
    per_page = items.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).cast("int").alias("n_items"))
    pages = (parsed.where(F.col("item_no") == 0).select("crawl_id", "page_no", "n_li")
             .join(page_totals(parsed), "crawl_id")
             .where(F.col("page_no").between(1, F.col("total_pages")))
             .join(per_page, ["crawl_id", "page_no"], "left")
             .withColumn("n_items", F.coalesce("n_items", F.lit(0))))
    # Per crawl: the first empty page and whether page 1 has a valid item. Partial
    # aggregates, so a crawl with very many pages is still reduced before it moves.
    rules = pages.groupBy("crawl_id").agg(
        F.min(F.when(F.col("n_li") == 0, F.col("page_no"))).alias("_cut"),
        F.max(F.when((F.col("page_no") == 1) & (F.col("n_li") > 0) & (F.col("n_items") > 0), 1)).alias("_ok"))
    return (pages.join(rules.where(F.col("_ok").isNotNull()), "crawl_id")
            .where(F.col("_cut").isNull() | (F.col("page_no") < F.col("_cut")))
            .select("crawl_id", "page_no", "n_items"))


CRAWL_ROW_SCHEMA = T.StructType(
    [T.StructField("crawl_id", T.StringType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("item_no", T.IntegerType()), T.StructField("rank", T.IntegerType()),
     T.StructField("goods_no", T.StringType()), T.StructField("title", T.StringType()),
     T.StructField("subtitle", T.StringType()), T.StructField("author", T.StringType()),
     T.StructField("publisher", T.StringType()), T.StructField("pub_date", T.StringType()),
     T.StructField("sale_price", T.LongType()), T.StructField("list_price", T.LongType()),
     T.StructField("points", T.LongType()), T.StructField("sale_index", T.LongType()),
     T.StructField("rating", T.DoubleType()), T.StructField("review_count", T.LongType()),
     T.StructField("position", T.IntegerType())])


def kept_items(parsed: DataFrame) -> DataFrame:
    """Valid items of the pages that the stop rules keep."""
    items = extract_items(parsed)
    # Stored, so that Spark knows its size: as long as it is small, the items need no shuffle.
    pages = materialize(select_pages(parsed, items).select("crawl_id", "page_no"))
    return items.join(pages, ["crawl_id", "page_no"], "left_semi")


def crawl_listings(parsed: DataFrame) -> DataFrame:
    """Items of kept pages, numbered per crawl by rank, page and item (rank 0 first)."""
    return number_rows(kept_items(parsed), ["rank", "page_no", "item_no"], ["crawl_id"])


def crawl_health(pages: DataFrame, parsed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per crawl with stored pages: fetch counts, failures, refetches, late pages and yield.

    Fetch figures come from partial aggregates over the page rows (the HTML itself is
    only tested for null); a page is late when its last fetch is earlier than the last
    fetch of the page before it, found by an equi-join on (crawl, page - 1) rather than
    a per-crawl window. Page total, first empty page, kept pages and kept items follow
    the crawler's rules as in ``select_pages``.
    """
    per_page = pages.groupBy("crawl_id", "page_no").agg(
        F.count_distinct("fetched_at").alias("_times"),
        F.max(F.col("html").isNotNull()).alias("_has_html"),
        F.max("fetched_at").alias("_last"))
    before = per_page.select("crawl_id", (F.col("page_no") + 1).alias("page_no"),
                             F.col("_last").alias("_prev_last"))
    paged = per_page.join(before, ["crawl_id", "page_no"], "left")
    fetches = paged.groupBy("crawl_id").agg(
        F.sum("_times").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(~F.col("_has_html")).alias("n_failed_pages"),
        F.count_if(F.col("_times") > 1).alias("n_refetched_pages"),
        F.count_if(F.col("_last") < F.col("_prev_last")).alias("n_late_pages"))
    cut = (parsed.where((F.col("item_no") == 0) & (F.col("n_li") == 0))
           .groupBy("crawl_id").agg(F.min("page_no").alias("first_empty_page")))
    kept = select_pages(parsed).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_kept_pages"), F.sum("n_items").alias("n_kept_items"))
    runs = crawl_runs.select("crawl_id", "category_id", F.col("finished_at").isNull().alias("unfinished"))
    return (fetches.join(runs, "crawl_id", "left")
            .join(page_totals(parsed), "crawl_id", "left")
            .join(cut, "crawl_id", "left")
            .join(kept, "crawl_id", "left")
            .select("crawl_id", "category_id", "unfinished", "n_fetches", "n_pages", "n_failed_pages",
                    "n_refetched_pages", "n_late_pages", "total_pages", "first_empty_page",
                    F.coalesce("n_kept_pages", F.lit(0)).alias("n_kept_pages"),
                    F.coalesce("n_kept_items", F.lit(0)).cast("long").alias("n_kept_items")))
