"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import run_dir
from shelfwise.sources.tables import read_table


#: Spark's switch for removing the shuffle files of a query as soon as it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage: later jobs read the files, which survive lost executors. The
    shuffle files behind ``df`` are of no use then, and Spark drops them at once; else the
    disks would hold those of all steps until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def sampled(wanted: int, total: int, *keys: Column | str) -> Column:
    """True for about ``wanted`` of ``total`` rows, chosen by the 64-bit hash of ``keys``."""
    share = min(1.0, wanted / max(total, 1))
    return F.xxhash64(*keys) < F.lit(min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")
