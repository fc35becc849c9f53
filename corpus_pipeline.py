"""Turns raw documents into token ids for training, one stored stage after the other.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the one before kept.
Its rows are written as Parquet to the cluster's shared folder and read again, so a
later stage, or a restart after lost executors, never recomputes an earlier one. The
tables ``labels`` and ``benchmark`` are read from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe_automaton, decontamination, jaccard_join, pii_tagger, quality_classifier,
)
from shelfwise.llm.corpus_queries import GOOD_SCORE, training_labels, vocabulary_path
from shelfwise.llm.storage import documents, stored
from shelfwise.llm.text_stats import text_statistics
from shelfwise.session import ship_package
from shelfwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.7; null texts are judged as empty ones."""
    ship_package(spark)
    stats = stored(text_statistics(docs).select("doc_id", "shape"), "text_stats")
    model = quality_classifier.fit_quality(stats, training_labels(spark, base_dir))
    return docs.where(quality_classifier.score_text(model)("text") >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id.

    Rows are told apart by a number of their own, so repeated ids and missing ones are
    reduced like any others. Texts without words are copies only if their ids are equal.
    """
    ship_package(spark)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = jaccard_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    wordless = F.col("n_shingles") == 0
    first = (groups.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row")
             .groupBy(F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")))
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark.

    A row is known by a hash of its id and text, so missing and repeated ids do no harm.
    """
    ship_package(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    leaks = decontamination.find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data and ``n_chars`` to match."""
    ship_package(spark)
    redacted = docs.withColumn("text", pii_tagger.redact(pii_tagger.fit_tagger(docs))("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document."""
    ship_package(spark)
    return bpe_automaton.encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
