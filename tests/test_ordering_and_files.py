"""Dense numbering against row_number, and CSV / TSV round trips through the readers."""

import os
import tempfile

import numpy as np

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import number_rows
from shelfwise.schema import TABLES
from shelfwise.sources import catalog_csv as CSV


def test_number_rows_matches_row_number(spark):
    # A skewed layout: one group holds most rows, ties on the first key.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") % 17).alias("k"), F.col("id")).repartition(7)
    got = number_rows(df, ["k", "id"], ["g"])
    w = Window.partitionBy("g").orderBy("k", "id")
    expect = df.withColumn("position", F.row_number().over(w))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    flat = number_rows(df, [F.desc("k"), "id"])
    expect_flat = df.withColumn("position", F.row_number().over(Window.orderBy(F.desc("k"), "id")))
    assert flat.exceptAll(expect_flat).count() == 0


def test_catalog_csv_round_trip(spark):
    # Made-up listings with quotes, commas, a line break, empty text and nulls.
    rows = [
        (1, "crawl-a", None, 1, "11", 'Say "hi", world', "", "A, B 저", None, "2024년 3월",
         "27,000원", "", None, "12.7", "9.6", "3"),
        (2, "crawl-a", None, None, "12", "Two\nlines", None, "", "P", "", "1", "2", "3", "4", "5", "6"),
        (3, "crawl-b", None, 7, "13", "Third", "s", "a", "p", "d", "1", "2", "3", "4", "5", "6"),
    ]
    listings = spark.createDataFrame(rows, TABLES["book_listings"])
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "files")
    CSV.write_listing_csv(listings, out, ["listing_id"])
    first = next(f for d, _, fs in os.walk(out) for f in fs if f.endswith(".csv")
                 for f in [os.path.join(d, f)])
    with open(first, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = CSV.read_catalog_csv(spark, out).orderBy("row_id").collect()
    assert [r.row_id for r in back] == [0, 1, 2]

    def read_as(v):
        return None if v == "" else v

    for src, got in zip(rows, back):
        assert got.rank == src[3]
        assert (got.goods_no, got.title, got.subtitle, got.author, got.publisher, got.pub_date) == \
            tuple(read_as(v) for v in src[4:10])
        assert (got.sale_price, got.list_price, got.points) == tuple(read_as(v) for v in src[10:13])
    assert back[0].file_name.endswith(".csv")


def test_vector_tsv_round_trip(spark):
    vecs = spark.createDataFrame([(3, [0.5, -1.25, 3.0e-8]), (1, [1.0, 2.0, 3.0]), (2, [7.0])],
                                 "listing_id long, embedding array<float>")
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "m")
    CSV.write_vectors_tsv(vecs, out)
    back = CSV.read_vectors_tsv(spark, out).orderBy("row_id").collect()
    as_float = [float(np.float32(x)) for x in (0.5, -1.25, 3.0e-8)]
    assert [(r.row_id, r.embedding) for r in back] == [
        (0, [1.0, 2.0, 3.0]), (1, [7.0]), (2, as_float)]
    bad = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "bad.tsv")
    with open(bad, "w") as fh:
        fh.write("1.0\t2.0\nx\t1\n")
    got = CSV.read_vectors_tsv(spark, bad).orderBy("row_id").collect()
    assert got[0].embedding == [1.0, 2.0] and got[1].embedding is None
