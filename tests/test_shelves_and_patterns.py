"""Products on several shelves, and searches by regular expression."""

import datetime

import pytest
from shelfwise.operators.shelves import shelf_overlap

NOON = datetime.datetime(2024, 5, 1, 12, tzinfo=datetime.timezone.utc)


def test_overlap_counts_shelves_of_all_sources(spark):
    snapshots = spark.createDataFrame(
        [("s1", NOON, "a", 3), ("s1", NOON, "a", 2), ("s1", NOON, "b", 1), ("s2", NOON, "c", None)],
        "category_id string, captured_at timestamp, goods_no string, rank int")
    items = "crawl_id string, goods_no string, rank int"
    catalog = spark.createDataFrame([("k1", "a", 0), ("lost", "b", 4)], items)
    pages = spark.createDataFrame([("k2", "c", 7)], items)
    runs = spark.createDataFrame([("k1", "s2", NOON), ("k2", "s3", NOON + datetime.timedelta(days=1))],
                                 "crawl_id string, category_id string, started_at timestamp")
    day = NOON.date()
    assert sorted(map(tuple, shelf_overlap(snapshots, catalog, pages, runs).collect())) == [
        (day, "a", "s1", 2, 2), (day, "a", "s2", None, 2)]
