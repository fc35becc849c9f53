"""Cleaning functions and the typed catalogue on small hand-built rows."""

from pyspark.sql import functions as F

from shelfwise.functions import clean as C
from shelfwise.functions.text import normalize_key, search_term
from shelfwise.operators.catalog import prepare_catalog
from shelfwise.schema import TABLES


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_clean_int(spark):
    got = one_col(spark, ["27,000원", "-5", "12.5", "27000.0", "없음", "", None,
                          "1234567890123456789012", "２３"], C.clean_int)
    assert got == [27000, 5, 125, 270000, 0, 0, 0, 0, 0]


def test_clean_float(spark):
    got = one_col(spark, ["평점 9.6", "10", "1,234.5", "", None, "-3.5"], C.clean_float)
    assert got == [9.6, 10.0, 1.0, 0.0, 0.0, 3.5]


def test_clean_author(spark):
    got = one_col(spark, [" 홍길동 저", "홍길동 등저", "홍길동 저/김철수 역", "홍길동저", None,
                          "A 등저 저", "B 저"], C.clean_author)
    assert got == ["홍길동", "홍길동", "홍길동 저/김철수 역", "홍길동저", None, "A", "B"]


def test_coerce_numeric(spark):
    got = one_col(spark, ["12.7", "-3.9", "1,234", "12d", "abc", None, "", " 42 ",
                          "99999999999999999999"], C.coerce_numeric)
    assert got == [12, -3, 0, 0, 0, 0, 0, 42, 0]


def test_product_link(spark):
    got = one_col(spark, ["00123", "", None, "12a", "99999999999999999999"],
                  lambda c: C.product_link(c, "P/"))
    assert got == ["P/123", "", "", "", ""]


def test_discount_examples(spark):
    df = spark.createDataFrame([(30000, 27000), (10000, 9004), (10000, 9006), (10000, 10390),
                                (0, 500), (100, 100)], "l long, s long")
    t = C.discount_tenths("l", "s")
    got = [(r[0], r[1]) for r in df.select(C.discount_pct(t), C.discount_int(t)).collect()]
    assert got == [(10.0, 10), (10.0, 10), (9.9, 9), (-3.9, -3), (0.0, 0), (0.0, 0)]


def test_publication_parts(spark):
    df = spark.createDataFrame([(v,) for v in ["2024년 3월", "2024-03-01", "2024년 13월", "미정",
                                                "", None, "2024년03월", "2024"]], "d string")
    got = [tuple(r) for r in df.select(C.pub_year("d"), C.pub_month("d"), C.pub_ym("d")).collect()]
    assert got == [(2024, 3, "2024-03"), (2024, None, None), (2024, 13, "2024-13"),
                   (None, None, None), (None, None, None), (None, None, None),
                   (2024, 3, "2024-03"), (2024, None, None)]


def test_normalize_key():
    assert normalize_key("ＡＩ ①") == "ai 1"
    assert normalize_key(None) == ""
    assert normalize_key(normalize_key("ＣＯＤＥ")) == normalize_key("ＣＯＤＥ")
    assert search_term("  Ｃ++ ") == "c++"


def test_prepare_catalog_defaults(spark):
    # Made-up listing rows for the test, including empty and missing fields.
    rows = [
        (1, "c1", None, None, "0012", "ＡＩ Book", "", "", "", "", "27,000원", "", None, "12.7", "x", None),
        (2, "c1", None, 3, "77", "C++ 입문", "부제", "홍길동 저", "(주)출판", "2024년 3월",
         "9,000", "10000", "500", "1,234", "9.6", "42"),
    ]
    raw = spark.createDataFrame(rows, TABLES["book_listings"])
    got = prepare_catalog(raw).orderBy("listing_id").collect()
    a, b = got
    assert (a.rank, a.subtitle, a.author, a.publisher, a.pub_date) == (0, None, None, None, None)
    assert (a.sale_price, a.list_price, a.points, a.sale_index, a.rating) == (27000, 0, 0, 12, 0.0)
    assert (a.discount_pct, a.discount_int, a.link, a.image) == (0.0, 0, "https://shop.example.test/goods/12", "")
    assert (a.title_norm, a.author_norm, a.subtitle_norm) == ("ai book", "", "")
    assert (b.rank, b.sale_index, b.discount_int, b.pub_ym, b.title_norm) == (3, 0, 10, "2024-03", "c++ 입문")
    assert b.author == "홍길동 저"
