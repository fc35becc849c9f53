"""Declared schemas of the stored tables and of the catalogue CSV files."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
VECTOR = T.ArrayType(T.FloatType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


META = _schema(
    ("title", S), ("author", S), ("publisher", S), ("pub_date", S), ("sale_price", L),
    ("list_price", L), ("discount_int", I), ("rank", I), ("link", S),
)

TABLES: dict[str, T.StructType] = {
    "shelf_categories": _schema(("category_id", S), ("name_ko", S), ("slug", S), ("list_url", S)),
    "crawl_runs": _schema(
        ("crawl_id", S), ("category_id", S), ("delivery", S), ("started_at", TS),
        ("finished_at", TS), ("page_size", I),
    ),
    "list_pages": _schema(
        ("crawl_id", S), ("page_no", I), ("fetched_at", TS), ("http_status", I), ("html", S),
    ),
    "book_listings": _schema(
        ("listing_id", L), ("crawl_id", S), ("captured_at", TS), ("rank", I), ("goods_no", S),
        ("title", S), ("subtitle", S), ("author", S), ("publisher", S), ("pub_date", S),
        ("sale_price", S), ("list_price", S), ("points", S), ("sale_index", S), ("rating", S),
        ("review_count", S),
    ),
    "book_vectors": _schema(("listing_id", L), ("embedding", VECTOR)),
    "vector_index": _schema(
        ("id", S), ("listing_id", L), ("document", S), ("embedding", VECTOR), ("meta", META),
        ("indexed_at", TS),
    ),
    "chat_requests": _schema(
        ("request_id", L), ("session_id", S), ("asked_at", TS), ("received_at", TS),
        ("question", S), ("model_reply", S),
    ),
    "shelf_snapshots": _schema(
        ("entry_id", L), ("category_id", S), ("captured_at", TS), ("rank", I), ("goods_no", S),
        ("sale_price", L),
    ),
    "request_vectors": _schema(("request_id", L), ("embedding", VECTOR)),
}

# Raw listing fields in the order the crawler writes them, with the Korean CSV header
# names it uses: rank, product number, title, subtitle, author, publisher, publication
# date, sale price, list price, points, sales index, rating, review count.
RAW_FIELDS = [
    "rank", "goods_no", "title", "subtitle", "author", "publisher", "pub_date",
    "sale_price", "list_price", "points", "sale_index", "rating", "review_count",
]
KOREAN_HEADER = [
    "순위", "상품번호", "도서명", "부제목", "저자", "출판사", "출판일",
    "판매가", "정가", "적립포인트", "판매지수", "평점", "리뷰수",
]

# Column order of the typed catalogue.
CATALOG_COLUMNS = [
    "listing_id", "crawl_id", "rank", "goods_no", "title", "subtitle", "author", "publisher",
    "pub_date", "sale_price", "list_price", "points", "sale_index", "rating", "review_count",
    "link", "image", "discount_pct", "discount_int", "pub_year", "pub_month", "pub_ym",
    "title_norm", "author_norm", "subtitle_norm",
]
