"""Catalogue CSV files (Korean header, UTF-8 with byte-order mark) and vector TSV files.

Readers declare their schema, never infer it, and number rows densely in file then
line order without a single-partition window: the scan records each row's file,
split offset and position inside its task, and ``number_rows`` turns those into
dense positions. Writers produce one headed CSV per crawl, sorted inside the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ordering import number_rows
from shelfwise.schema import KOREAN_HEADER, RAW_FIELDS

BOM = "\ufeff"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def source_order(df: DataFrame) -> DataFrame:
    """Attach file name, path, split start and in-task position of every scanned row."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every catalogue CSV below ``path`` with the 13 raw fields as text.

    Fields may hold quoted quotes and line breaks (multi-line parsing). Empty fields
    read as null, quoted or not. ``row_id`` numbers rows from 0 in file
    path then line order; ``file_name`` is the file's base name.
    """
    schema = T.StructType([T.StructField(h, T.StringType()) for h in KOREAN_HEADER])
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS)
           .option("multiLine", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv").csv(path))
    named = raw.select(*[F.col(h).alias(f) for h, f in zip(KOREAN_HEADER, RAW_FIELDS)])
    tagged = source_order(named)
    numbered = number_rows(tagged, ["_file_path", "_block", "_seq"], name="_pos", dtype="long")
    return numbered.select(
        (F.col("_pos") - 1).alias("row_id"), "file_name",
        F.col("rank").try_cast("int").alias("rank"),
        *[f for f in RAW_FIELDS if f != "rank"], "_file_path")


def crawl_id_from_path(path: Column) -> Column:
    """The crawl id of a file: its ``crawl_id=...`` folder, else its base name without extension."""
    folder = F.regexp_extract(path, r"crawl_id=([^/]+)", 1)
    base = F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)
    return F.when(F.length(folder) > 0, folder).otherwise(base)


def write_listing_csv(df: DataFrame, path: str, order: Sequence[str], by: str = "crawl_id",
                      bom: bool = True) -> None:
    """One headed CSV output per value of ``by`` (folder ``by=<value>``), sorted by ``order``.

    Columns are the 13 raw fields under their Korean header names; a byte-order mark
    starts every file when ``bom`` is set. Nulls are written as empty fields. All rows of
    a crawl meet in one task, so each crawl is exactly one file; a crawl is one bestseller
    list of some hundred rows.
    """
    header = [(BOM + h) if (bom and i == 0) else h for i, h in enumerate(KOREAN_HEADER)]
    out = (df.repartition(by).sortWithinPartitions(by, *order)
           .select(by, *[F.col(f).cast("string").alias(h) for f, h in zip(RAW_FIELDS, header)]))
    (out.write.partitionBy(by).options(**CSV_OPTIONS).option("emptyValue", '""')
     .mode("errorifexists").csv(path))


def write_table_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """A headed CSV (no byte-order mark) of ``df`` in ``order``, as ordered part files."""
    df.orderBy(*order).write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def write_vectors_tsv(vectors: DataFrame, path: str, order: str = "listing_id") -> None:
    """One vector per line as tab-separated decimal floats, no header, in ``order``."""
    lines = vectors.orderBy(order).select(
        F.array_join(F.transform("embedding", lambda x: x.cast("string")), "\t").alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_vectors_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Vectors of a headerless TSV matrix; row_id is the zero-based line number.

    A field that is not a number makes that line's embedding null.
    """
    text = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    numbered = number_rows(source_order(text), ["_file_path", "_block", "_seq"], name="_pos", dtype="long")
    fields = F.split(F.col("value"), "\t")
    values = F.transform(fields, lambda x: F.when(
        x.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), x.try_cast("float")))
    parsed = F.when(F.forall(values, lambda x: x.isNotNull()), values)
    return numbered.select((F.col("_pos") - 1).alias("row_id"), parsed.alias("embedding"))
