"""Dashboard aggregations over any (possibly filtered) catalogue.

Every aggregate is a partial aggregate, one shuffle on the group key and a final
aggregate, so a publisher holding a large share of all rows is combined map-side
before it moves. Top-n lists are taken with ``orderBy().limit(n)``, which Spark runs
as a per-partition top-n and a merge of n rows per partition; only those n rows are
ever broadcast back. Exact quartiles are read from a per-(publisher, price) count
table, so no task ever holds a publisher's whole price list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.clean import ustrip
from shelfwise.operators.ordering import number_rows

# Discount bands on the whole-number discount, open on the left and closed on the
# right, with the labels the dashboard shows: (0,5], (5,10], (10,15], (15,20],
# (20,30], (30,100].
DISCOUNT_BANDS = [
    (1, "~5%", 0, 5),
    (2, "6~10%", 5, 10),
    (3, "11~15%", 10, 15),
    (4, "16~20%", 15, 20),
    (5, "21~30%", 20, 30),
    (6, "30%+", 30, 100),
]

# Histogram widths are 1, 2 or 5 times a power of ten; 5e18 is the largest that a
# long can hold.
_WIDTHS = [m * 10 ** e for e in range(19) for m in (1, 2, 5)]


def overview_metrics(catalog: DataFrame) -> DataFrame:
    """Rows, mean sale price (zeros included), mean whole-number discount, distinct publishers."""
    return catalog.agg(
        F.count(F.lit(1)).alias("n_books"),
        F.avg("sale_price").alias("avg_sale_price"),
        F.avg("discount_int").alias("avg_discount"),
        F.count_distinct("publisher").alias("n_publishers"),
    )


def dataset_summary(catalog: DataFrame) -> DataFrame:
    """Rows, distinct publishers, price extremes and the first and last publication text.

    Publication text is compared as text in code-point order, which is the byte order
    of UTF-8 that Spark uses for strings.
    """
    return catalog.agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_distinct("publisher").alias("n_publishers"),
        F.min("sale_price").alias("min_sale_price"),
        F.max("sale_price").alias("max_sale_price"),
        F.min("pub_date").alias("min_pub_date"),
        F.max("pub_date").alias("max_pub_date"),
    )


def filter_bounds(catalog: DataFrame) -> DataFrame:
    """Default search-filter limits: top price, publication-year range, largest rank."""
    return catalog.agg(
        F.max("sale_price").alias("max_sale_price"),
        F.min("pub_year").alias("min_pub_year"),
        F.max("pub_year").alias("max_pub_year"),
        F.max("rank").alias("max_rank"),
    )


def distinct_publishers(catalog: DataFrame) -> DataFrame:
    """Every distinct non-null publisher text, numbered in code-point order."""
    pubs = catalog.where(F.col("publisher").isNotNull()).select("publisher").distinct()
    return number_rows(pubs, ["publisher"]).select("position", "publisher")


def _group_counts(catalog: DataFrame, key: str) -> DataFrame:
    return (catalog.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n_books")))


def _top_by_count(catalog: DataFrame, key: str, n: int, extra: list[Column] | None = None) -> DataFrame:
    """The n most frequent non-null values of ``key``; ties by the value itself."""
    counts = catalog.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_books"), *(extra or []))
    top = counts.orderBy(F.desc("n_books"), F.asc(key)).limit(n)
    # At most n rows reach this window.
    order = Window.orderBy(F.desc("n_books"), F.asc(key))
    return top.withColumn("position", F.row_number().over(order).cast("int"))


def top_publishers(catalog: DataFrame, n: int = 15) -> DataFrame:
    """The n publishers with the most rows (n from 5 to 30), ties by publisher text."""
    if not 5 <= n <= 30:
        raise ValueError("n must lie between 5 and 30")
    return _top_by_count(catalog, "publisher", n).select("position", "publisher", "n_books")


def top_authors(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent whole author credit lines (no splitting into names)."""
    return _top_by_count(catalog, "author", n).select("position", "author", "n_books")


def publisher_avg_price(catalog: DataFrame, n: int = 15) -> DataFrame:
    """Mean sale price of the n publishers with the most rows, numbered from the cheapest."""
    top = _top_by_count(catalog, "publisher", n, [F.avg("sale_price").alias("avg_sale_price")])
    order = Window.orderBy(F.asc("avg_sale_price"), F.asc("publisher"))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "publisher", "n_books", "avg_sale_price",
    )


def top100_publisher_prices(catalog: DataFrame, lo: int = 1, hi: int = 100, n: int = 15) -> DataFrame:
    """Among ranks lo..hi, the n publishers with most rows and their mean price (4 decimals)."""
    top = _top_by_count(catalog.where(F.col("rank").between(lo, hi)), "publisher", n,
                        [F.avg("sale_price").alias("avg_raw")])
    order = Window.orderBy(F.asc("avg_sale_price"), F.asc("publisher"))
    rounded = top.select("publisher", "n_books", F.round("avg_raw", 4).alias("avg_sale_price"))
    return rounded.withColumn("position", F.row_number().over(order).cast("int"))


def publication_trend(catalog: DataFrame) -> DataFrame:
    """Rows per publication year-month; months without rows are absent."""
    return _group_counts(catalog, "pub_ym").select("pub_ym", "n_books")


def _floor_div(v: Column, w: Column) -> Column:
    return F.call_function("div", v - F.pmod(v, w), w)


def _bin_width(stats: DataFrame, max_bins: int) -> Column:
    """Smallest 1/2/5 x 10^k width giving at most ``max_bins`` bins between lo and hi.

    ``stats`` is the one-row aggregate holding ``lo`` and ``hi``; the result is a
    scalar subquery over its 57 candidate widths.
    """
    widths = F.array(*[F.lit(w).cast("long") for w in _WIDTHS])
    cands = stats.select("lo", "hi", F.explode(widths).alias("w"))
    fits = _floor_div(F.col("hi"), F.col("w")) - _floor_div(F.col("lo"), F.col("w")) + 1 <= max_bins
    return cands.where(fits).agg(F.min("w")).scalar()


def price_histogram(catalog: DataFrame, max_bins: int = 40) -> DataFrame:
    """Sale and list price histograms on shared left-closed bins of a 1/2/5 x 10^k width."""
    stats = catalog.agg(
        F.least(F.min("sale_price"), F.min("list_price")).alias("lo"),
        F.greatest(F.max("sale_price"), F.max("list_price")).alias("hi"),
    )
    width = _bin_width(stats, max_bins)
    values = catalog.select(F.expr(
        "stack(2, 'sale_price', sale_price, 'list_price', list_price) AS (series, v)"))
    binned = values.select("series", (_floor_div(F.col("v"), width) * width).alias("bin_start"))
    return (binned.groupBy("series", "bin_start").agg(F.count(F.lit(1)).alias("n_books"))
            .select("series", F.col("bin_start").cast("long").alias("bin_start"),
                    (F.col("bin_start") + width).cast("long").alias("bin_end"), "n_books"))


def discount_histogram(catalog: DataFrame, max_bins: int = 20) -> DataFrame:
    """Histogram of the whole-number discount, negatives included, at most ``max_bins`` bins."""
    v = F.col("discount_int").cast("long")
    stats = catalog.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    width = _bin_width(stats, max_bins)
    binned = catalog.select((_floor_div(v, width) * width).alias("bin_start"))
    return (binned.groupBy("bin_start").agg(F.count(F.lit(1)).alias("n_books"))
            .select(F.col("bin_start").cast("int").alias("bin_start"),
                    (F.col("bin_start") + width).cast("int").alias("bin_end"), "n_books"))


def _band_table(catalog: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(no).cast("int").alias("band_no"), F.lit(label).alias("band"))
            for no, label, _, _ in DISCOUNT_BANDS]
    return catalog.sparkSession.range(1).select(F.inline(F.array(*rows)))


def discount_bands(catalog: DataFrame) -> DataFrame:
    """Titled-row count and mean sale price in each of six fixed discount bands.

    A discount of 0 or less, or above 100, is in no band; empty bands stay, with
    count 0 and a null mean.
    """
    # Band number of each whole discount 1..100, looked up by index so that the
    # discount expression is referenced once (filters pushed below the projection
    # would otherwise repeat it for every band).
    by_value = [next(no for no, _, lo, hi in DISCOUNT_BANDS if lo < v <= hi) for v in range(1, 101)]
    band = F.get(F.array(*[F.lit(b) for b in by_value]), F.col("discount_int") - 1)
    # Rows in no band form a null group, which the join from the band table drops.
    stats = (catalog.select(band.alias("band_no"), "title", "sale_price")
             .groupBy("band_no")
             .agg(F.count("title").alias("n_books"), F.avg("sale_price").alias("avg_sale_price")))
    return (_band_table(catalog).join(stats, "band_no", "left")
            .select("band_no", "band", F.coalesce("n_books", F.lit(0)).alias("n_books"),
                    "avg_sale_price")
            .orderBy("band_no"))


def rows_of_top_publishers(catalog: DataFrame, n: int = 15) -> DataFrame:
    """Catalogue rows whose publisher is among the n with the most rows (semi-join)."""
    top = _top_by_count(catalog, "publisher", n).select("publisher")
    # ``top`` holds at most n rows, so broadcasting it is safe at any catalogue size.
    return catalog.join(F.broadcast(top), "publisher", "left_semi")


def _price_counts(catalog: DataFrame, top: DataFrame) -> DataFrame:
    """(publisher, sale_price, count) of the top publishers, with cumulative counts."""
    rows = catalog.join(F.broadcast(top.select("publisher")), "publisher", "left_semi")
    counts = rows.groupBy("publisher", "sale_price").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("publisher").orderBy("sale_price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("cum_end", F.sum("c").over(upto))
            .withColumn("total", F.sum("c").over(Window.partitionBy("publisher"))))


def _value_at(index: Column) -> Column:
    """Aggregate: the sorted value at zero-based ``index`` of a publisher's price list."""
    return F.min(F.when(F.col("cum_end") > index, F.col("sale_price")))


def price_box_stats(catalog: DataFrame, n: int = 10) -> DataFrame:
    """Quartiles (linear interpolation at (count-1)p), whiskers and outliers per top publisher.

    Quartiles come from a table of counts per distinct price, ordered by price inside
    each publisher, so memory per task grows with the number of distinct prices rather
    than with the number of rows.
    """
    top = _top_by_count(catalog, "publisher", n)
    counts = _price_counts(catalog, top)
    parts = {}
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("total") - 1) * F.lit(p)
        parts[f"{name}_lo"] = _value_at(F.floor(pos))
        parts[f"{name}_hi"] = _value_at(F.ceil(pos))
        parts[f"{name}_frac"] = F.max(pos - F.floor(pos))
    q = counts.groupBy("publisher").agg(
        F.max("total").alias("n_books"), *[v.alias(k) for k, v in parts.items()])
    q = q.select("publisher", "n_books", *[
        (F.col(f"{m}_lo") + F.col(f"{m}_frac") * (F.col(f"{m}_hi") - F.col(f"{m}_lo")))
        .cast("double").alias(m) for m in ("q1", "median", "q3")])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("lf"), (F.col("q3") + 1.5 * iqr).alias("uf"))
    price = F.col("sale_price")
    # ``fences`` has one row per top publisher (at most n rows).
    tails = counts.join(F.broadcast(fences.select("publisher", "lf", "uf")), "publisher").groupBy("publisher").agg(
        F.min(F.when(price >= F.col("lf"), price)).alias("lower_whisker"),
        F.max(F.when(price <= F.col("uf"), price)).alias("upper_whisker"),
        F.sum(F.when((price < F.col("lf")) | (price > F.col("uf")), F.col("c")).otherwise(0))
        .alias("n_outliers"),
    )
    return q.join(tails, "publisher").select(
        "publisher", "n_books", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"))


def approx_price_quartiles(catalog: DataFrame, n: int = 10, accuracy: int = 10000) -> DataFrame:
    """Sketch-based sale-price quartiles of the top publishers, in bounded memory per group.

    ``percentile_approx`` returns actual values whose rank is within count/accuracy of
    the exact rank.
    """
    top = _top_by_count(catalog, "publisher", n).select("publisher")
    rows = catalog.join(F.broadcast(top), "publisher", "left_semi")
    qs = rows.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.percentile_approx("sale_price", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    return qs.select("publisher", "n_books", F.col("qs")[0].alias("q1"),
                     F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))


def approx_distinct_publishers(catalog: DataFrame, crawl_runs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and estimated distinct publishers per shelf from mergeable HLL sketches.

    Listings are first reduced to one sketch and one count per crawl, so the join to
    the crawl runs moves one row per crawl instead of every listing.
    """
    per_crawl = catalog.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("publisher", lg_k).alias("sk"))
    runs = crawl_runs.select("crawl_id", "category_id")
    return (per_crawl.join(runs, "crawl_id").groupBy("category_id")
            .agg(F.sum("n").alias("n_books"),
                 F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("n_publishers_approx")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def shelf_crawl_summary(catalog: DataFrame, crawl_runs: DataFrame, shelves: DataFrame) -> DataFrame:
    """Listings and mean price per shelf and UTC crawl day, with crawl counts.

    Listings are pre-aggregated per crawl before joining crawl runs and shelves.
    """
    per_crawl = catalog.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("s"))
    runs = crawl_runs.select("crawl_id", "category_id", "started_at", "finished_at")
    joined = (per_crawl.join(runs, "crawl_id")
              .join(shelves.select("category_id", "name_ko"), "category_id"))
    return (joined.groupBy("category_id", utc_date(F.col("started_at")).alias("crawl_day"), "name_ko")
            .agg(F.count(F.lit(1)).alias("n_crawls"),
                 F.sum("n").alias("n_books"),
                 (F.sum("s") / F.sum("n")).alias("avg_sale_price"),
                 F.count(F.when(F.col("finished_at").isNull(), 1)).alias("n_unfinished"))
            .select("category_id", "crawl_day", "name_ko", "n_crawls", "n_books",
                    "avg_sale_price", "n_unfinished"))


def bestseller_movement(catalog: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Rank and price change of every product against the shelf's previous crawl.

    Crawls of a shelf that have listings are numbered by start time; a product listed twice in one crawl
    counts by its first row (smallest listing id). Each crawl's products are joined to
    the previous crawl's on (shelf, product, crawl number - 1), an equi-join that
    spreads a product present in every crawl over all crawl numbers instead of one
    window partition. ``rank_change`` is positive when the product climbed; the
    previous values are null for a product new to the list.
    """
    firsts = (catalog.groupBy("crawl_id", "goods_no")
              .agg(F.min_by(F.struct("rank", "sale_price"), F.col("listing_id")).alias("_f"))
              .select("crawl_id", "goods_no", F.col("_f.rank").alias("rank"),
                      F.col("_f.sale_price").alias("sale_price")))
    listed = crawl_runs.join(firsts.select("crawl_id").distinct(), "crawl_id", "left_semi")
    crawls = number_rows(listed.select("crawl_id", "category_id", "started_at"),
                         ["started_at", "crawl_id"], ["category_id"], name="crawl_no")
    current = firsts.join(crawls.select("crawl_id", "category_id", "crawl_no"), "crawl_id")
    previous = current.select(
        "category_id", "goods_no", (F.col("crawl_no") + 1).alias("crawl_no"),
        F.col("rank").alias("prev_rank"), F.col("sale_price").alias("prev_sale_price"))
    return (current.join(previous, ["category_id", "goods_no", "crawl_no"], "left")
            .select("category_id", "crawl_id", "crawl_no", "goods_no", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
                    "sale_price", "prev_sale_price",
                    (F.col("sale_price") - F.col("prev_sale_price")).alias("price_change")))


def publisher_name_variants(catalog: DataFrame) -> DataFrame:
    """Publisher spellings that differ only by surrounding white space or a '(주)' prefix.

    One row per cleaned name with more than one spelling: the spellings with their row
    counts (in code-point order) and the total. Counting per spelling first keeps the
    per-name lists as short as the number of spellings.
    """
    key = F.regexp_replace(ustrip(F.col("publisher")), r"^\(주\)(?U)\s*", "")
    spellings = (catalog.where(F.col("publisher").isNotNull())
                 .groupBy(key.alias("name"), "publisher").agg(F.count(F.lit(1)).alias("n")))
    grouped = spellings.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_books"),
        F.array_sort(F.collect_list(F.struct(F.col("publisher"), F.col("n").alias("n_books")))).alias("spellings"))
    return grouped.where(F.col("n_spellings") > 1).select("name", "n_spellings", "n_books", "spellings")
