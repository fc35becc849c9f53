"""List-page extraction: the parser on hand-written markup, page totals and stop rules."""

import datetime
from html.parser import HTMLParser

import pandas as pd

from shelfwise.operators import extract as X
from shelfwise.schema import TABLES

# Made-up list page for the test: a full item, a bare item, an item without a product
# number, an item without a title link, an entity and a pager with an end link.
PAGE = """
<html><head><script>var s = "<li data-goods-no='999'><a class='gd_name'>x</a></li>";</script></head>
<body><ul id="yesBestList">
  <li data-goods-no="100000001">
    <em class="ico rank">1</em><img src="x.jpg">
    <a class="gd_name">Tables &amp; Streams</a><span class="gd_nameE">A Primer</span>
    <span class="info_auth"><a>홍길동</a> 저</span>
    <span class="info_pub">Example Press</span><span class="info_date">2024년 03월</span>
    <strong class="txt_num"><em class="yes_b">27,000</em>원</strong>
    <span class="txt_num dash"><em class="yes_m">30,000</em>원</span>
    <span class="yPoint">1,500원</span><span class="saleNum">판매지수 12,345</span>
    <span class="rating_grade"><em class="yes_b">9.6</em></span>
    <span class="rating_rvCount"><em class="txC_blue">42</em></span>
  </li>
  <li data-goods-no="100000002"><a class="gd_name">Bare</a>
    <strong class="txt_num"><em class="yes_b">9,000</em></strong></li>
  <li data-goods-no=""><a class="gd_name">No number</a></li>
  <li data-goods-no="100000004"><em class="ico rank">4</em></li>
</ul>
<div class="yesUI_pagen"><a class="num">2</a><a class="bgYUI end" title="5">end</a></div>
</body></html>
"""

# Made-up page with an unclosed li, a pager without an end link, and a nested list.
BROKEN = """
<ul id="yesBestList">
  <li data-goods-no="1"><a class="gd_name">One</a><em class="ico rank">1</em>
  <li data-goods-no="2"><a class="gd_name">Two</a><ul><li>inner</li></ul></li>
</ul>
<div class="yesUI_pagen"><a class="num">1</a><a class="num"> 7 </a><a class="num">next</a></div>
"""


def test_parse_page_fields():
    page, items = X.parse_page(PAGE)
    assert page == {"layout": "shop", "n_li": 4, "end_title": "5", "page_links": ["2"]}
    first = items[0]
    assert first["goods_no"] == "100000001" and first["title"] == "Tables & Streams"
    assert first["author"] == "홍길동 저" and first["sale_price"] == "27,000"
    assert first["list_price"] == "30,000" and first["review_count"] == "42"
    assert items[1]["list_price"] is None and items[1]["rank"] is None
    assert items[2]["goods_no"] == "" and items[3]["title"] is None


def test_parse_page_recovers_broken_markup():
    page, items = X.parse_page(BROKEN)
    assert page["n_li"] == 2 and page["end_title"] is None and page["page_links"] == ["1", "7", "next"]
    assert [i["title"] for i in items] == ["One", "Two"]
    assert items[0]["rank"] == "1"


def test_standard_parser_reads_only_unusual_tags(monkeypatch):
    asked, read = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: asked.append(self.rawdata[i:i + 7]) or read(self, i))
    assert len(X.parse_page(PAGE)[1]) == 4
    assert asked == ["<script"]


def test_usual_and_unusual_tags_give_the_tree_of_the_standard_parser():
    class Standard(X.TreeBuilder):
        parse_starttag = HTMLParser.parse_starttag

    def tree(builder, html):
        builder.feed(html)
        builder.close()
        show = lambda n: n if isinstance(n, str) else (n.tag, n.attrs, [show(c) for c in n.children])
        return show(builder.root)

    # Made-up markup with mistakes, as pages written by hand have them.
    for html in (PAGE, BROKEN, "", "<", "a < b <i>c</i", "<A Href=\"x&amp;y\" href=\"z\">1 &lt; 2</A >t", "<a b='1'>q</a><a b=1>r</a x>",
                 "<br/><br / ><img alt=\"\"/>x<p", "<title><b>t</b></title><i>u</i>", "<b>1<!-- <b>2 --><b>3</b>", "<a b=\"1\"c=\"<li>\">x</a>",
                 "<i>1<style><b></style><b>2</b>", "<i>\x0b<a\x0bb=\"1\">\xa0</i>", "<a b=\"1>x</a><i>y</i>", "<i>x &am", "<i></><b>1</ b>2"):
        assert tree(X.TreeBuilder(), html) == tree(Standard(), html), html


def test_fields_belong_to_the_item_around_them():
    # Made-up page with lists and pagers inside others.
    page, items = X.parse_page("""
        <a class="gd_name">before</a><ul id="yesBestList"><div><li data-goods-no="0"><a class="gd_name">no item</a></li></div>
        <li data-goods-no="1"><ul><li><a class="gd_name">inner</a></li></ul><a class="gd_name">outer</a></li>
        <li data-goods-no="2"><em class="yes_b">5</em><strong class="txt_num"><em class="yes_b"></em><em class="yes_b">7</em></strong></li></ul>
        <ul id="yesBestList"><li data-goods-no="3"></li></ul>
        <div class="yesUI_pagen"><div class="yesUI_pagen"><a class="num">3</a></div><a class="num">4</a></div><a class="num">5</a>""")
    assert [(i["goods_no"], i["title"], i["sale_price"]) for i in items] == [("1", "inner", None), ("2", None, "")]
    assert page == {"layout": "shop", "n_li": 2, "end_title": None, "page_links": ["3", "4"]}


def test_elements_that_no_selector_names_are_never_looked_at(monkeypatch):
    looked, matches = set(), X.Node.matches
    monkeypatch.setattr(X.Node, "matches", lambda self, sel: looked.add(self.tag) or matches(self, sel))
    assert len(X.parse_page("<p>Menu</p>" + PAGE.replace("<img", "<b>New</b><img"))[1]) == 4
    assert "a" in looked and not looked & {"p", "b", "img"}


def _pages(spark, rows):
    t = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(c, p, t + datetime.timedelta(seconds=s), st, h) for c, p, s, st, h in rows], TABLES["list_pages"])


def test_items_totals_and_stop_rules(spark):
    empty = '<ul id="yesBestList"></ul>'
    rows = [("a", 1, 0, 200, PAGE), ("a", 2, 1, 429, None), ("a", 3, 2, 200, PAGE),
            ("a", 4, 3, 200, empty), ("a", 5, 4, 200, PAGE),
            ("a", 3, 2, 200, PAGE),                      # an exact repeat
            ("b", 1, 0, 200, BROKEN), ("b", 2, 1, 200, PAGE),
            ("c", 1, 0, None, None), ("c", 2, 1, 200, PAGE),
            ("d", 1, 0, 200, empty)]
    parsed = X.parse_pages(_pages(spark, rows))
    items = X.extract_items(parsed).orderBy("crawl_id", "page_no", "item_no").collect()
    a1 = [r for r in items if r.crawl_id == "a" and r.page_no == 1]
    assert [(r.item_no, r.rank, r.sale_price, r.list_price, r.author) for r in a1] == [
        (1, 1, 27000, 30000, "홍길동"), (2, 0, 9000, 9000, "")]
    totals = {r.crawl_id: r.total_pages for r in X.page_totals(parsed).collect()}
    assert totals == {"a": 5, "b": 7, "d": 1}
    kept = sorted((r.crawl_id, r.page_no, r.n_items) for r in X.select_pages(parsed).collect())
    assert kept == [("a", 1, 2), ("a", 3, 2), ("b", 1, 2), ("b", 2, 2)]
    listed = X.crawl_listings(parsed).orderBy("crawl_id", "position").collect()
    assert [(r.crawl_id, r.position, r.page_no, r.item_no) for r in listed if r.crawl_id == "a"] == [
        ("a", 1, 1, 2), ("a", 2, 3, 2), ("a", 3, 1, 1), ("a", 4, 3, 1)]


def test_crawl_health(spark):
    empty = '<ul id="yesBestList"></ul>'
    rows = [("a", 1, 5, 200, PAGE), ("a", 2, 1, 429, None), ("a", 3, 2, 200, PAGE),
            ("a", 4, 3, 200, empty), ("a", 3, 2, 200, PAGE), ("a", 3, 9, 200, PAGE),
            ("c", 1, 0, None, None), ("c", 2, 1, 200, PAGE)]
    pages = _pages(spark, rows)
    runs = spark.createDataFrame([("a", "S1", None, None, None, 24)], TABLES["crawl_runs"])
    got = {r.crawl_id: r for r in X.crawl_health(pages, X.parse_pages(pages), runs).collect()}
    a, c = got["a"], got["c"]
    assert (a.category_id, a.unfinished, a.n_fetches, a.n_pages, a.n_failed_pages) == ("S1", True, 5, 4, 1)
    # Last fetches by page: 5, 1, 9, 3 seconds; pages 2 and 4 finished before the page
    # ahead of them, so two pages are late.
    assert (a.n_refetched_pages, a.n_late_pages, a.total_pages, a.first_empty_page) == (1, 2, 5, 4)
    assert (a.n_kept_pages, a.n_kept_items) == (2, 4)
    assert (c.category_id, c.n_failed_pages, c.total_pages, c.n_kept_pages, c.n_kept_items) == (None, 1, None, 0, 0)


def test_parsed_rows_are_handed_on_in_portions():
    """A worker that is given many pages at once never holds all their rows."""
    page = '<ul id="yesBestList">' + '<li data-goods-no="7"><a class="gd_name">Book</a></li>' * 100 + "</ul>"
    pages = pd.DataFrame({"crawl_id": "c", "page_no": range(1, 101), "fetched_at": pd.Timestamp("2024-01-01"), "html": page})
    sizes = [len(part) for part in X._parse_batches((X.SHOP_LAYOUT,))(iter([pages]))]
    assert sum(sizes) == 100 * 101
    assert max(sizes) < X.PORTION_ROWS + 101


def test_listings_stay_in_place_when_joined_with_small_tables(spark):
    """Kept pages and starts of positions are few, so the many listings are not shuffled for them."""
    page = '<ul id="yesBestList">' + '<li data-goods-no="7"><a class="gd_name">Book</a></li>' * 100 + "</ul>"
    crawls = [(f"c{k % 5}", k // 5 + 1, k, 200, page + '<div class="yesUI_pagen"><a class="num">9</a></div>') for k in range(50)]
    parsed = X.parse_pages(_pages(spark, crawls))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "8k")
    try:
        for rows in (X.kept_items(parsed), X.crawl_listings(parsed)):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
            assert rows.count() == 5 * 9 * 100
    finally:
        spark.conf.set(threshold, usual)
