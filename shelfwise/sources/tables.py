"""Reading the stored Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import TABLES
from shelfwise.session import ship_package


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the declared schema when one is known.

    Declaring the schema keeps the read from depending on file footers and lets
    Catalyst push filters and column pruning into the Parquet scan.
    """
    ship_package(spark)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
