"""Catalogue CSV files whose headers differ by age or supplier, read by column name.

Files with equal headers are read together, each column goes where its name or an alias of
it belongs, and lines with a wrong number of fields are set aside instead of being guessed at.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ordering import number_rows
from shelfwise.session import materialize
from shelfwise.sources.catalog_csv import BOM, CSV_OPTIONS, crawl_id_from_path, source_order

_BROKEN = "_broken"


def _files_by_header(spark: SparkSession, path: str, pattern: str) -> dict[str, list[str]]:
    """The files below ``path`` by their first line. Only file names reach the driver, as with any listing."""
    lines = source_order(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(path))
    first = lines.where("_block = 0").groupBy("_file_path").agg(F.min_by("value", "_seq").alias("header"))
    return {row.header: row.files for row in first.groupBy("header").agg(F.collect_list("_file_path").alias("files")).collect()}


def read_mixed_csv(spark: SparkSession, path: str, columns: Mapping[str, Sequence[str]], broken_dir: str,
                   pattern: str = "*.csv") -> DataFrame:
    """Rows of all files below ``path`` that ``pattern`` matches, with the fields that ``columns`` names.

    ``columns`` maps each field to the header names it may stand under. Columns of other
    names are ignored, fields that a file lacks are null, and so are empty ones; all others are
    texts as they stand. Returns ``crawl_id`` (from the file's folder or name), ``position`` from
    1 in file order, and the fields. Lines with more or fewer fields than their header are
    written to the table ``broken_dir`` with ``file`` and ``text``.

    A file is read by one task, as its fields may hold line breaks.
    """
    parts = []
    for header, files in sorted(_files_by_header(spark, path, pattern).items()):
        names = next(csv.reader([header.removeprefix(BOM)]))
        place = {field: next((k for k, name in enumerate(names) if name in known), None) for field, known in columns.items()}
        schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))] + [T.StructField(_BROKEN, T.StringType())])
        rows = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("columnPruning", "false")
                .option("columnNameOfCorruptRecord", _BROKEN).csv(files))
        parts.append(source_order(rows).select(
            "_file_path", "_seq", _BROKEN, *((F.lit(None).cast("string") if k is None else F.col(f"c{k}")).alias(field)
                                             for field, k in place.items())))
    if not parts:
        raise FileNotFoundError(f"no {pattern} files below {path}")
    rows = materialize(reduce(DataFrame.unionByName, parts))
    rows.where(F.col(_BROKEN).isNotNull()).select(F.col("_file_path").alias("file"), F.col(_BROKEN).alias("text")).write.parquet(broken_dir)
    whole = rows.where(F.col(_BROKEN).isNull()).withColumn("crawl_id", crawl_id_from_path(F.col("_file_path")))
    return number_rows(whole, ["_file_path", "_seq"], ["crawl_id"], dtype="long").select("crawl_id", "position", *columns)
