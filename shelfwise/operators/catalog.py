"""Raw listing rows to the typed catalogue that every analysis and search reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import clean as C
from shelfwise.functions.text import normalize_text
from shelfwise.schema import CATALOG_COLUMNS

DEFAULT_LINK_PREFIX = "https://shop.example.test/goods/"


def prepare_catalog(raw: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX,
                    key: str = "listing_id", keep: Sequence[str] = ()) -> DataFrame:
    """Type and derive every catalogue column in one projection.

    One row per input row, none dropped or merged. Empty subtitle, author, publisher
    and publication text become null (as a CSV round trip makes them); prices, points
    and review counts keep every ASCII digit; the sales index is read as a plain number;
    the rating is the first decimal number. Derived: product link, discount in percent
    and whole percent, publication year, month and year-month, and the NFKC lower-case
    search keys of title, author and subtitle.

    ``key`` names the row identity column (``listing_id`` for stored listings,
    ``row_id`` for rows read from CSV files); it and the columns ``keep`` are carried
    through unchanged.
    """
    empty_to_null = {c: F.nullif(F.col(c), F.lit("")) for c in ("subtitle", "author", "publisher", "pub_date")}
    # Clean prices first and derive the discount from the cleaned columns, so the
    # cleaning expressions are evaluated once per row rather than inlined repeatedly.
    raw = raw.withColumns({"_sale": C.clean_int("sale_price"), "_list": C.clean_int("list_price")})
    raw = raw.withColumn("_tenths", C.discount_tenths("_list", "_sale"))
    sale, list_, tenths = F.col("_sale"), F.col("_list"), F.col("_tenths")
    pub = empty_to_null["pub_date"]
    cols = {
        key: F.col(key),
        "crawl_id": F.col("crawl_id") if "crawl_id" in raw.columns else F.lit(None).cast("string"),
        "rank": F.coalesce(F.col("rank").cast("int"), F.lit(0)),
        "goods_no": F.col("goods_no"),
        "title": F.col("title"),
        "subtitle": empty_to_null["subtitle"],
        "author": empty_to_null["author"],
        "publisher": empty_to_null["publisher"],
        "pub_date": pub,
        "sale_price": sale,
        "list_price": list_,
        "points": C.clean_int("points"),
        "sale_index": C.coerce_numeric(F.col("sale_index").cast("string")),
        "rating": C.clean_float(F.col("rating").cast("string")),
        "review_count": C.clean_int("review_count"),
        "link": C.product_link("goods_no", link_prefix),
        "image": F.lit(""),
        "discount_pct": C.discount_pct(tenths),
        "discount_int": C.discount_int(tenths),
        "pub_year": C.pub_year(pub),
        "pub_month": C.pub_month(pub),
        "pub_ym": C.pub_ym(pub),
        "title_norm": normalize_text("title"),
        "author_norm": normalize_text(empty_to_null["author"]),
        "subtitle_norm": normalize_text(empty_to_null["subtitle"]),
    }
    order = [key if c == "listing_id" else c for c in CATALOG_COLUMNS]
    return raw.select(*[cols[c].alias(c) for c in order], *keep)


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Store the catalogue as Parquet, sorted within files by row identity for pruning."""
    key = "listing_id" if "listing_id" in catalog.columns else "row_id"
    catalog.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
