"""Market reports, recommendations and unmet requests against plain Python."""

import collections
import datetime
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import market
from shelfwise.operators.catalog import prepare_catalog
from shelfwise.sources.tables import read_table

START = datetime.datetime(2026, 1, 30, tzinfo=datetime.timezone.utc)
HOURS = lambda n: datetime.timedelta(hours=n)


def test_discounts_compare_with_the_thirty_days_before(spark):
    draw = random.Random(9)
    seen = [(draw.choice(["a", "b", None]), START + HOURS(24 * draw.randrange(90)), draw.choice([0, 700, 800, 900])) for _ in range(240)]
    seen += [("c", START, 500), ("c", START + HOURS(720), 400), ("c", START + HOURS(1441), 450)]
    listed, pages, shelf = seen[0::3], seen[1::3], seen[2::3]
    catalog = spark.createDataFrame([(k, *row, 10.0) for k, row in enumerate(listed)],
                                    "listing_id long, goods_no string, captured_at timestamp, sale_price long, discount_pct double")
    frame = lambda rows, time: spark.createDataFrame(rows, f"goods_no string, {time} timestamp, sale_price long")
    got = market.real_discounts(catalog, frame(pages, "fetched_at"), frame(shelf, "captured_at")).collect()
    expected = {}
    for k, (goods_no, at, price) in enumerate(listed):
        before = [p for g, t, p in seen if g is not None and g == goods_no and p > 0 and HOURS(0) < at - t <= HOURS(720)]
        low = min(before, default=None)
        if price > 0:
            expected[k] = (len(before), low, None if low is None else pytest.approx((low - price) * 100 / low, abs=0.051))
    assert len(got) == len(expected)
    assert {r.listing_id: (r.n_before, r.lowest_before, r.real_pct) for r in got} == expected


def test_shares_count_a_product_once_a_day(spark):
    draw = random.Random(3)
    rows = [(draw.choice("xyz"), START + HOURS(5 * draw.randrange(20)), str(draw.randrange(9))) for _ in range(200)]
    names = {"0": "(주) One ", "1": "One", "2": " One", "3": "(주)(주)One", "4": None, "5": "(주)", "6": "Two"}
    products = spark.createDataFrame(list(names.items()), "goods_no string, publisher string")
    got = market.publisher_share(spark.createDataFrame(rows, "category_id string, captured_at timestamp, goods_no string"), products).collect()
    clean = {"0": "One", "1": "One", "2": "One", "3": "(주)One", "6": "Two"}
    shelf = collections.Counter((t.strftime("%Y-%m"), c, clean.get(g, "")) for c, t, g in {(c, t.replace(hour=0), g) for c, t, g in rows})
    every = collections.Counter((t.strftime("%Y-%m"), clean.get(g, "")) for t, g in {(t.replace(hour=0), g) for _, t, g in rows})
    assert {(r.month, r.category_id, r.publisher): (r.n_days, r.all_days) for r in got} == {
        key: (n, every[key[0], key[2]]) for key, n in shelf.items()}
    for month, category in {(r.month, r.category_id) for r in got}:
        assert sum(r.share for r in got if (r.month, r.category_id) == (month, category)) == pytest.approx(1)
    for r in got:
        assert r.all_share == pytest.approx(r.all_days / sum(n for (month, _), n in every.items() if month == r.month))


def test_credit_lines_name_authors_and_translators(spark):
    rows = [("1", 0, "가온 저/나래, 다솜 역"), ("1", 7, "나래,가온,, 가온 등저"), ("2", 3, "다솜 저 역 외 / 저"), ("3", 1, None), ("4", 1, " / ,")]
    got = market.contributors(spark.createDataFrame(rows, "goods_no string, rank int, author string"))
    assert {tuple(r) for r in got.collect()} == {
        ("가온", "author", 1, 2, 7), ("나래", "translator", 1, 1, None), ("다솜", "translator", 2, 2, 3),
        ("나래", "author", 1, 1, 7), ("저", "author", 1, 1, 3)}


def first_later_listings(catalog, requests):
    """Request by request and listing by listing, in plain Python."""
    result = {}
    for q in requests:
        meets = lambda r: ((q.min_price is None or r.sale_price >= q.min_price) and (q.max_price is None or r.sale_price <= q.max_price)
                           and (q.min_sale_index is None or r.sale_index >= q.min_sale_index)
                           and (q.max_sale_index is None or r.sale_index <= q.max_sale_index)
                           and any((q.word or "") in text for text in (r.title_norm, r.author_norm, r.subtitle_norm)))
        first = min(((r.captured_at, r.listing_id, r.goods_no, r.sale_price) for r in catalog if meets(r)), default=None)
        if first and first[0] > q.asked_at:
            result[q.request_id] = first
    return result


def test_correlations_equal_those_of_ranked_values(spark):
    draw = random.Random(5)
    one = lambda k: (f"c{k % 4}", draw.randrange(-3, 40), draw.randrange(30), draw.randrange(5000), draw.choice([0, 900, 1900, 99000]), 1000)
    rows = [one(k) for k in range(400)] + [("c4", 5, 0, 0, 100, 100), ("c9", 1, 1, 1, 1, 1)]
    catalog = spark.createDataFrame(rows, "crawl_id string, discount_int int, rank int, sale_index long, sale_price long, list_price long")
    runs = spark.createDataFrame([("c0", "x"), ("c1", "x"), ("c2", "y"), ("c3", "y"), ("c4", "z")], "crawl_id string, category_id string")
    got = {tuple(r)[:3]: (r.n_rows, r.correlation) for r in market.discount_correlation(catalog, runs).collect()}
    frame = pd.DataFrame(rows, columns=catalog.columns).merge(runs.toPandas())
    frame["discount_int"] = frame.discount_int.where((frame.sale_price > 0) & (frame.list_price > 0))
    for name in ("rank", "sale_index", "sale_price"):
        frame[name] = frame[name].where(frame[name] > 0)
    assert len(got) == 18
    for (shelf, a, b), (n, correlation) in got.items():
        both = frame[frame.category_id == shelf][[a, b]].dropna()
        expected = both.rank().corr().iloc[0, 1] if len(both) > 1 else None
        assert a < b and n == len(both)
        assert correlation == (None if expected is None or pd.isna(expected) else pytest.approx(expected))


def test_popularity_estimates_ignore_the_scores_set_aside(spark, sf001):
    catalog = prepare_catalog(read_table(spark, sf001, "book_listings")).select("listing_id", "rank", "sale_index")
    aside = F.col("listing_id") % 5 == 0
    changed = catalog.withColumn("sale_index", F.when(aside & (F.col("sale_index") > 0), 7).otherwise(F.col("sale_index")))
    first, second = (market.estimated_popularity(rows, ~aside).toPandas().set_index("listing_id") for rows in (catalog, changed))
    assert np.allclose(first.estimate, second.estimate.loc[first.index]) and (first.estimate > 0).all() and (first.sale_index > 0).all()
    known = first[~first.sale_index_estimated]
    judged, learned = known[known.index % 5 == 0], known[known.index % 5 != 0]
    error = lambda estimate: np.abs(np.log(estimate) - np.log(judged.sale_index)).mean()
    assert error(judged.estimate) <= 0.6 * error(learned.sale_index.median())
    nothing = market.estimated_popularity(catalog.withColumn("sale_index", F.lit(0).cast("long")), ~aside)
    assert nothing.where("estimate IS NOT NULL OR sale_index_estimated").count() == 0
