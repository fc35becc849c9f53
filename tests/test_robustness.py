"""Odd rows spoil nothing else, and whole jobs keep every row."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.functions import clean
from shelfwise.operators.analytics import bestseller_movement
from shelfwise.operators.extract import parse_page
from shelfwise.sources import catalog_csv as CSV
from shelfwise.sources.tables import read_table


def test_csv_keeps_edge_spaces_and_writes_one_file_per_crawl(spark, sf0001):
    out = f"{tempfile.mkdtemp(prefix='csv-')}/listings"
    listings = read_table(spark, sf0001, "book_listings")
    CSV.write_listing_csv(listings, out, ["listing_id"])
    fields = ["goods_no", "title", "publisher"]
    wanted = listings.select(*[F.when(F.col(f) != "", F.col(f)).alias(f) for f in fields])
    assert CSV.read_catalog_csv(spark, out).select(fields).exceptAll(wanted).count() == 0
    assert all(len(glob.glob(f"{folder}/*.csv")) == 1 for folder in glob.glob(f"{out}/crawl_id=*"))
    assert len(os.listdir(out)) >= listings.select("crawl_id").distinct().count()


def test_crawls_without_listings_are_no_previous_crawl(spark):
    catalog = spark.createDataFrame(
        [("a", "g", 1, 5, 100), ("c", "g", 2, 3, 90)],
        "crawl_id string, goods_no string, listing_id long, rank int, sale_price long")
    runs = spark.createDataFrame([("a", "s", 1), ("b", "s", 2), ("c", "s", 3)],
                                 "crawl_id string, category_id string, started_at int")
    moved = {r.crawl_id: r.rank_change for r in bestseller_movement(catalog, runs).collect()}
    assert moved == {"a": None, "c": 2}


def test_malformed_markup_keeps_the_items():
    page = '<![ x]><ul id="yesBestList"><li data-goods-no="7"><a class="gd_name">Title</a></li></ul>'
    assert len(parse_page(page)[1]) == 1


def test_extreme_discounts_do_not_fail(spark):
    prices = spark.createDataFrame([(100, 2_700_030_000), (30_000, 27_000), (1, 9 * 10 ** 18)], "l long, s long")
    tenths = clean.discount_tenths("l", "s")
    rows = prices.select(tenths.alias("t"), clean.discount_int(tenths).alias("i")).collect()
    assert rows[0].t == -27_000_299_000 and rows[0].i is None and rows[1].i == 10
