"""Products, price histories, topics and the search index on small tables built here."""

import collections
import datetime
import itertools
import random
import tempfile

import numpy as np
import pytest

from shelfwise.operators import extract as X
from shelfwise.operators import vectors as V
from shelfwise.plans import assistant, ingest
from shelfwise.session import ship_package
from shelfwise.sources.mixed_csv import read_mixed_csv
from shelfwise.sources.tables import read_table
from shelfwise.streaming.prices import PriceHistory

START = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def periods(rows):
    """Price periods in plain Python."""
    result = set()
    for goods_no, seen in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1], r[2])), key=lambda r: r[0]):
        runs = [(price, list(run)) for price, run in itertools.groupby([r for r in seen if r[3] is not None], key=lambda r: r[3])]
        for k, (price, run) in enumerate(runs):
            until = runs[k + 1][1][0][1] if k + 1 < len(runs) else None
            result.add((goods_no, k + 1, price, run[0][1], until, len(run)))
    return result


def test_late_readings_split_join_and_extend_periods(spark):
    ship_package(spark)
    draw = random.Random(4)
    rows = [(draw.choice("ab"), START + datetime.timedelta(hours=7 * draw.randrange(30)), k, draw.choice([10, 10, 12, None])) for k in range(150)]
    # Of one product: a period, then a reading that splits it, then one that joins what was apart.
    hours = lambda *readings: [("c", START + datetime.timedelta(hours=h), 1000 + h, p) for h, p in readings]
    batches = [rows[:60] + hours((0, 5), (40, 5), (90, 6)), rows[60:61] + hours((20, 6)), rows[61:] + hours((95, 5), (30, None)), []]
    folder, seen = tempfile.mkdtemp(prefix="prices-"), []
    for number, batch in enumerate(batches):
        seen += batch
        frame = spark.createDataFrame(batch, "goods_no string, captured_at timestamp, entry_id long, sale_price long")
        for _ in range(1 + number % 2):  # every second batch is replayed, as after a failure
            PriceHistory(spark, folder).add(frame, number)
        got = PriceHistory(spark, folder).periods().collect()
        utc = lambda t: t and t.astimezone(datetime.timezone.utc)
        assert len(got) == len(set(got))
        assert {(r.goods_no, r.period_no, r.sale_price, utc(r.valid_from), utc(r.valid_to), r.n_seen) for r in got} == periods(seen)


def vectors(spark, rows):
    ship_package(spark)
    return spark.createDataFrame([(k, [float(x) for x in row]) for k, row in rows], "goods_no string, embedding array<float>")


@pytest.fixture(scope="module")
def grouped():
    """Vectors around some directions, with a large group of equal ones."""
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 8))
    rows = [(f"g{k:03}", centres[k % 12] + 0.3 * draw.normal(size=8)) for k in range(400)]
    return rows + [(f"same{k:02}", rows[0][1]) for k in range(60)]


def test_synced_collection_needs_no_second_sync(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="sync-") + "/collection"
    report = assistant.sync_vector_index(spark, sf0001, folder)
    assert {r.action for r in report.select("action").distinct().collect()} >= {"add", "update", "keep"}
    collection = V.read_collection(spark.read.parquet(folder))
    assert collection.count() == report.where("action != 'remove'").count()
    again = V.compare_collections(collection, assistant.index_records(spark, sf0001), read_table(spark, sf0001, "book_listings"))
    assert again.where("action != 'keep'").count() == 0


def test_pages_are_read_with_the_layout_that_fits(spark):
    ship_package(spark)
    plain = X.Layout("plain", "books", "data-id", {**X.SHOP_LAYOUT.fields, "title": (None, ("b", {"name"}))}, *[("div", {"pages"})] * 3)
    html = ['<ul id="yesBestList"><li data-goods-no="1"><a class="gd_name">One</a></li></ul>',
            '<ul id="books"><li data-id="2"><b class="name">Two</b></li></ul>', "<p>maintenance</p>", '<ul id="books"></ul>', None]
    pages = spark.createDataFrame([("c", k, START, 200, text) for k, text in enumerate(html, 1)],
                                  "crawl_id string, page_no int, fetched_at timestamp, http_status int, html string")
    out = tempfile.mkdtemp(prefix="layouts-")
    got = ingest.extract_with_layouts(pages, [X.SHOP_LAYOUT, plain], out)
    assert {(r.page_no, r.goods_no, r.title) for r in got.collect()} == {(1, "1", "One"), (2, "2", "Two")}
    assert [r.page_no for r in spark.read.parquet(f"{out}/unread_pages").collect()] == [3]


def test_csv_columns_are_matched_by_name_and_broken_lines_set_aside(spark, tmp_path):
    files = {"one": '﻿title,price\n"a ""b""\nc", 5\n,\nbroken\nlast,7\n', "two": "note,cost,name\nx,6,d\n1,2,3,4\n"}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    columns = {"title": ["title", "name"], "price": ["price", "cost"], "author": ["author"]}
    broken = tempfile.mkdtemp(prefix="broken-") + "/lines"
    got = read_mixed_csv(spark, str(tmp_path), columns, broken).collect()
    assert {tuple(r) for r in got} == {("one", 1, 'a "b"\nc', " 5", None), ("one", 2, None, None, None), ("one", 3, "last", "7", None),
                                       ("two", 1, "d", "6", None)}
    assert sorted((r.file.rsplit("/")[-1], r.text) for r in spark.read.parquet(broken).collect()) == [("one.csv", "broken"), ("two.csv", "1,2,3,4")]
