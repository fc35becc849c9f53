"""Dashboard reports over the catalogue of one data folder.

Each function takes a session and the folder holding the stored tables and returns
the report as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import analytics as A
from shelfwise.operators import extract as X
from shelfwise.operators import shelves
from shelfwise.operators.search import price_vs_rank as price_vs_rank_rows
from shelfwise.operators.search import rank_range
from shelfwise.plans.common import catalog
from shelfwise.session import run_dir
from shelfwise.sources.tables import read_table


def overview_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: rows, mean sale price, mean whole discount, distinct publishers."""
    return A.overview_metrics(catalog(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct publishers, price extremes and first and last publication text."""
    return A.dataset_summary(catalog(spark, base_dir))


def filter_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default search-filter limits: top price, year range and largest rank."""
    return A.filter_bounds(catalog(spark, base_dir))


def distinct_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct publisher, numbered in code-point order."""
    return A.distinct_publishers(catalog(spark, base_dir))


def top_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 publishers with the most rows."""
    return A.top_publishers(catalog(spark, base_dir), 15)


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent whole author credit lines."""
    return A.top_authors(catalog(spark, base_dir), 20)


def publisher_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price of the 15 largest publishers, numbered from the cheapest."""
    return A.publisher_avg_price(catalog(spark, base_dir), 15)


def top100_publisher_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among the top 100 ranks, the 15 publishers with most rows and their mean price."""
    return A.top100_publisher_prices(catalog(spark, base_dir, (1, 100)), 1, 100, 15).select(
        "publisher", "n_books", "avg_sale_price", "position")


def publication_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per publication year-month."""
    return A.publication_trend(catalog(spark, base_dir))


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale and list price histograms on shared bins (at most 40)."""
    return A.price_histogram(catalog(spark, base_dir), 40)


def discount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-discount histogram (at most 20 bins)."""
    return A.discount_histogram(catalog(spark, base_dir), 20)


def discount_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titled rows and mean price in the six discount bands."""
    return A.discount_bands(catalog(spark, base_dir))


def price_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of sale price for the 10 largest publishers."""
    return A.price_box_stats(catalog(spark, base_dir), 10)


def rows_of_top_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows of the 15 largest publishers."""
    return A.rows_of_top_publishers(catalog(spark, base_dir), 15).select(
        "listing_id", "publisher", "sale_price")


def approx_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based price quartiles of the 10 largest publishers."""
    return A.approx_price_quartiles(catalog(spark, base_dir), 10)


def approx_distinct_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and estimated distinct publishers per shelf."""
    return A.approx_distinct_publishers(catalog(spark, base_dir),
                                        read_table(spark, base_dir, "crawl_runs"))


def shelf_crawl_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings, crawls and mean price per shelf and UTC crawl day."""
    return A.shelf_crawl_summary(catalog(spark, base_dir),
                                 read_table(spark, base_dir, "crawl_runs"),
                                 read_table(spark, base_dir, "shelf_categories"))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def overview_page(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 50,
                  out_dir: str | None = None) -> DataFrame:
    """Dashboard overview: headline figures of the whole catalogue, charts of the rank slice.

    The slice's top publishers, publication trend, price and discount histograms and
    discount bands are written under ``out_dir``; the headline row is returned.
    """
    out = out_dir or run_dir(spark, "overview_page")
    cat = catalog(spark, base_dir)
    sliced = rank_range(catalog(spark, base_dir, (lo, hi)), lo, hi)
    _write(A.top_publishers(sliced, 15), f"{out}/top_publishers")
    _write(A.publication_trend(sliced), f"{out}/publication_trend")
    _write(A.price_histogram(sliced, 40), f"{out}/price_histogram")
    _write(A.discount_histogram(sliced, 20), f"{out}/discount_histogram")
    _write(A.discount_bands(sliced), f"{out}/discount_bands")
    return A.overview_metrics(cat)


def price_analysis_page(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard price page: discount bands returned; figures, scatter, histograms, boxes written."""
    out = out_dir or run_dir(spark, "price_analysis_page")
    cat = catalog(spark, base_dir)
    _write(A.overview_metrics(cat), f"{out}/overview_metrics")
    _write(price_vs_rank_rows(cat), f"{out}/price_vs_rank")
    _write(A.price_histogram(cat, 40), f"{out}/price_histogram")
    _write(A.discount_histogram(cat, 20), f"{out}/discount_histogram")
    _write(A.price_box_stats(cat, 10), f"{out}/price_box_stats")
    return A.discount_bands(cat)


def publisher_analysis_page(spark: SparkSession, base_dir: str, n: int = 15,
                            out_dir: str | None = None) -> DataFrame:
    """Dashboard publisher page: count, mean price and price spread of the top n publishers.

    The top authors are written under ``out_dir`` as the page's second table.
    """
    out = out_dir or run_dir(spark, "publisher_analysis_page")
    cat = catalog(spark, base_dir)
    _write(A.top_authors(cat, 20), f"{out}/top_authors")
    top = A.top_publishers(cat, n)
    avg = A.publisher_avg_price(cat, n).select("publisher", "avg_sale_price")
    box = A.price_box_stats(cat, n).select("publisher", "q1", "median", "q3", "n_outliers")
    return (top.join(avg, "publisher").join(box, "publisher")
            .select("position", "publisher", "n_books", "avg_sale_price", "q1", "median", "q3",
                    "n_outliers"))


def bestseller_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's rank and price change since the previous crawl of its shelf."""
    return A.bestseller_movement(catalog(spark, base_dir), read_table(spark, base_dir, "crawl_runs"))


def shelf_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each product stays on each bestseller shelf, and when it returns."""
    return shelves.shelf_stays(read_table(spark, base_dir, "shelf_snapshots"))


def shelf_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products listed on more than one shelf on a day, with their best rank on each."""
    pages = X.parse_pages(read_table(spark, base_dir, "list_pages"))
    return shelves.shelf_overlap(read_table(spark, base_dir, "shelf_snapshots"), catalog(spark, base_dir),
                                 X.kept_items(pages), read_table(spark, base_dir, "crawl_runs"))


def publisher_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishers written in several ways, for cleaning review."""
    return A.publisher_name_variants(catalog(spark, base_dir))
