"""Shared inputs of the jobs: the stored tables of one data folder and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import prepare_catalog
from shelfwise.sources.tables import read_table


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_listings")


def catalog(spark: SparkSession, base_dir: str, ranks: tuple[int, int] | None = None) -> DataFrame:
    """The typed catalogue of ``book_listings``, as a lazy projection.

    Catalyst prunes every derived column a plan does not read, including the
    Python-side search keys, so cheap reports pay only for what they use. ``ranks``
    (lo >= 1, hi) keeps only that rank slice and filters the stored rank column
    itself, so the filter reaches the Parquet scan (an absent rank, typed as 0, is
    outside every slice anyway).
    """
    raw = listings(spark, base_dir)
    if ranks is not None:
        raw = raw.where(F.col("rank").between(max(ranks[0], 1), ranks[1]))
    return prepare_catalog(raw)
