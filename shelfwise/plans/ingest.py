"""Ingest jobs: stored list pages and CSV files to listings and the typed catalogue.

Also the per-column cleaning views, which show one cleaning rule applied to every
stored listing next to the text it started from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import clean as C
from shelfwise.functions.text import normalize_text as norm
from shelfwise.operators import extract as X
from shelfwise.operators.catalog import DEFAULT_LINK_PREFIX, write_catalog
from shelfwise.operators.catalog import prepare_catalog as type_listings
from shelfwise.operators.ordering import number_rows
from shelfwise.operators.search import rank_range
from shelfwise.plans.common import catalog, listings
from shelfwise.schema import CATALOG_COLUMNS
from shelfwise.session import run_dir
from shelfwise.sources import catalog_csv as CSV
from shelfwise.sources.tables import read_table


def clean_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale price text next to its whole-number reading."""
    return listings(spark, base_dir).select(
        "listing_id", F.col("sale_price").alias("value_text"), C.clean_int("sale_price").alias("value"))


def clean_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating text next to its first decimal number."""
    return listings(spark, base_dir).select(
        "listing_id", F.col("rating").alias("value_text"), C.clean_float("rating").alias("value"))


def clean_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit lines with the trailing role words removed."""
    return listings(spark, base_dir).select(
        "listing_id", F.col("author").alias("author_raw"), C.clean_author("author").alias("author"))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales-index text next to its truncated number."""
    return listings(spark, base_dir).select(
        "listing_id", F.col("sale_index").alias("value_text"),
        C.coerce_numeric("sale_index").alias("value"))


def product_link(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Product page link of every listing."""
    return listings(spark, base_dir).select(
        "listing_id", "goods_no", C.product_link("goods_no", prefix).alias("link"))


def discount_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned prices with the exact discount percentage and whole discount."""
    cleaned = listings(spark, base_dir).select(
        "listing_id", C.clean_int("list_price").alias("list_price"),
        C.clean_int("sale_price").alias("sale_price"))
    tenths = cleaned.withColumn("_t", C.discount_tenths("list_price", "sale_price"))
    return tenths.select("listing_id", "list_price", "sale_price",
                         C.discount_pct("_t").alias("discount_pct"),
                         C.discount_int("_t").alias("discount_int"))


def publication_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication year, month and year-month of every listing."""
    return listings(spark, base_dir).select(
        "listing_id", "pub_date", C.pub_year("pub_date").alias("pub_year"),
        C.pub_month("pub_date").alias("pub_month"), C.pub_ym("pub_date").alias("pub_ym"))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """NFKC lower-case search keys of title, author and subtitle."""
    return listings(spark, base_dir).select(
        "listing_id", norm("title").alias("title_norm"), norm("author").alias("author_norm"),
        norm("subtitle").alias("subtitle_norm"))


def prepare_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type every stored listing, store the catalogue as Parquet and return the stored rows."""
    out = out_dir or run_dir(spark, "catalog")
    write_catalog(catalog(spark, base_dir), out)
    return spark.read.parquet(out).select(*CATALOG_COLUMNS)


def _parsed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.parse_pages(read_table(spark, base_dir, "list_pages"))


def extract_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid items of every stored list page, cleaned."""
    return X.extract_items(X.latest_fetch(X.parse_raw(read_table(spark, base_dir, "list_pages"))))


def extract_with_layouts(pages: DataFrame, layouts: Sequence[X.Layout], out_dir: str | None = None) -> DataFrame:
    """Valid items of pages of several designs, each read with the layout that fits it.

    Pages with HTML that fit none are listed in the stored table ``unread_pages``.
    """
    out = out_dir or run_dir(pages.sparkSession, "page_layouts")
    parsed = X.parse_pages(pages, layouts)
    X.unread_pages(parsed).write.parquet(f"{out}/unread_pages")
    return X.extract_items(parsed)


def detect_page_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page total of every crawl from its first page; no other page is parsed."""
    first = read_table(spark, base_dir, "list_pages").where(F.col("page_no") == 1)
    return X.page_totals(X.latest_fetch(X.parse_raw(first)))


def select_crawl_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages each crawl keeps under the stop rules, with their item counts."""
    return X.select_pages(_parsed_pages(spark, base_dir))


CRAWL_CSV_COLUMNS = ["crawl_id", "position", "page_no", "item_no", "rank", "goods_no", "title",
                     "author", "publisher", "sale_price", "list_price", "sale_index"]


def crawl_pages_to_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole collection job: stored pages of every crawl to one ranked CSV per crawl.

    Page totals, stop rules and item extraction as in the crawler; rows are numbered per
    crawl by rank, page and item and written with a byte-order mark and the Korean
    header. Crawls that yield nothing write nothing.
    """
    out = out_dir or run_dir(spark, "crawl_csv")
    rows = X.crawl_listings(_parsed_pages(spark, base_dir))
    CSV.write_listing_csv(rows, f"{out}/csv", ["position"])
    return rows.select(*CRAWL_CSV_COLUMNS)


def write_catalog_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each crawl's catalogue rows as a headed CSV sorted by rank, ties by listing id."""
    out = out_dir or run_dir(spark, "catalog_csv")
    numbered = number_rows(catalog(spark, base_dir).drop("title_norm", "author_norm", "subtitle_norm"),
                           ["rank", "listing_id"], ["crawl_id"])
    CSV.write_listing_csv(numbered, f"{out}/csv", ["position"])
    return numbered.select("crawl_id", "position", "listing_id", "rank")


EXPORT_COLUMNS = ["position", "listing_id", "rank", "goods_no", "title", "publisher", "sale_price",
                  "list_price", "discount_pct", "discount_int", "pub_ym", "link"]


def export_rank_slice(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 50,
                      out_dir: str | None = None) -> DataFrame:
    """A rank slice with every catalogue column, numbered in source order, written as CSV."""
    out = out_dir or run_dir(spark, "rank_slice")
    numbered = number_rows(rank_range(catalog(spark, base_dir, (lo, hi)), lo, hi), ["listing_id"])
    full = numbered.select("position", *CATALOG_COLUMNS)
    CSV.write_table_csv(full, f"{out}/csv", ["position"])
    return full.select(*EXPORT_COLUMNS)


def load_catalog_files(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Whole loading job: catalogue CSV files to the typed catalogue, stored as Parquet.

    Rows get dense ``row_id`` values in file then line order; the crawl id comes from
    the file's folder or name.
    """
    out = out_dir or run_dir(spark, "loaded_catalog")
    rows = CSV.read_catalog_csv(spark, csv_path).withColumn(
        "crawl_id", CSV.crawl_id_from_path(F.col("_file_path")))
    typed = type_listings(rows, key="row_id")
    write_catalog(typed, out)
    return spark.read.parquet(out)


def crawl_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl: how its page fetches went and how many pages and items it yielded."""
    pages = read_table(spark, base_dir, "list_pages")
    return X.crawl_health(pages, X.parse_pages(pages), read_table(spark, base_dir, "crawl_runs"))
