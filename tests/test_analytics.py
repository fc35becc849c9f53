"""Dashboard aggregates on small hand-built catalogues, against NumPy and hand-worked values."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import analytics as A


def cat(spark, rows):
    # Made-up catalogue rows for the test: (listing_id, publisher, sale_price, list_price, discount_int, title).
    return spark.createDataFrame(
        rows, "listing_id long, publisher string, sale_price long, list_price long, discount_int int, title string")


def test_discount_bands_edges(spark):
    discounts = [0, -3, 5, 6, 15, 20, 30, 31, 100, 101]
    df = cat(spark, [(i, "p", 1000 * (i + 1), 0, d, "t") for i, d in enumerate(discounts)])
    got = [(r.band_no, r.band, r.n_books, r.avg_sale_price) for r in A.discount_bands(df).collect()]
    assert got == [(1, "~5%", 1, 3000.0), (2, "6~10%", 1, 4000.0), (3, "11~15%", 1, 5000.0),
                   (4, "16~20%", 1, 6000.0), (5, "21~30%", 1, 7000.0), (6, "30%+", 2, 8500.0)]
    empty = A.discount_bands(df.limit(0)).collect()
    assert [(r.n_books, r.avg_sale_price) for r in empty] == [(0, None)] * 6


def test_histograms_cover_every_row(spark):
    rows = [(i, "p", v, lv, d, "t") for i, (v, lv, d) in enumerate(
        [(0, 0, -900), (27000, 30000, 10), (1305000, 0, 0), (99, 100, -1), (27000, 27000, 100)])]
    df = cat(spark, rows)
    ph = A.price_histogram(df, 40).collect()
    for series in ("sale_price", "list_price"):
        assert sum(r.n_books for r in ph if r.series == series) == len(rows)
    widths = {r.bin_end - r.bin_start for r in ph}
    assert widths == {50000}
    assert max(r.bin_start for r in ph) // 50000 - min(r.bin_start for r in ph) // 50000 + 1 <= 40
    dh = A.discount_histogram(df, 20).collect()
    assert sum(r.n_books for r in dh) == len(rows)
    assert {r.bin_end - r.bin_start for r in dh} == {100}
    assert min(r.bin_start for r in dh) == -900
    same = A.price_histogram(cat(spark, [(1, "p", 7, 7, 0, "t")]), 40).collect()
    assert [(r.bin_start, r.bin_end, r.n_books) for r in same] == [(7, 8, 1), (7, 8, 1)]


def test_price_box_stats_against_numpy(spark):
    rng = np.random.default_rng(3)
    rows, lid = [], 0
    groups = {"big": list(rng.integers(0, 60, 500) * 1000) + [10 ** 7], "one": [5000],
              "two": [1000, 4000], "ties": [7000] * 9 + [1, 10 ** 6]}
    for pub, prices in groups.items():
        for p in prices:
            lid += 1
            rows.append((lid, pub, int(p), 0, 0, "t"))
    got = {r.publisher: r for r in A.price_box_stats(cat(spark, rows), 10).collect()}
    assert set(got) == set(groups)
    for pub, prices in groups.items():
        v = np.sort(np.asarray(prices, dtype=np.float64))
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[pub]
        assert (r.n_books, r.q1, r.median, r.q3) == (len(v), q1, med, q3)
        assert r.lower_whisker == v[v >= lf].min() and r.upper_whisker == v[v <= uf].max()
        assert r.n_outliers == int(((v < lf) | (v > uf)).sum())


def test_top_lists_ties_and_nulls(spark):
    rows = [(i, p, 100, 0, 0, "t") for i, p in enumerate(["b", "a", "a", "b", None, None, None, "c", "X ", "X"])]
    top = A.top_publishers(cat(spark, rows), 5).orderBy("position").collect()
    assert [(r.position, r.publisher, r.n_books) for r in top] == [
        (1, "a", 2), (2, "b", 2), (3, "X", 1), (4, "X ", 1), (5, "c", 1)]
    avg = A.publisher_avg_price(cat(spark, rows).withColumn(
        "sale_price", F.when(F.col("publisher") == "a", 50).otherwise(F.col("sale_price"))), 2).collect()
    assert [(r.position, r.publisher) for r in sorted(avg, key=lambda r: r.position)] == [(1, "a"), (2, "b")]
