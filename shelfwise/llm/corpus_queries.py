"""Corpus jobs over the stored tables of a data folder: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe_automaton, decontamination, importance_sampling, jaccard_join, licence_scan, pii_tagger,
    quality_classifier, quality_forest, sharding, source_divergence, source_mixing, suffix_dedup,
    warc_bundles,
)
from shelfwise.llm.storage import documents, stored
from shelfwise.llm.text_stats import text_statistics
from shelfwise.sources.tables import read_table

GOOD_SCORE = 0.7
SHARDS = 40


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place, for shards of nearly equal bytes."""
    rows = stored(sharding.sized(documents(spark, base_dir)), "sized_rows")
    usage = stored(sharding.slot_usage(rows), "slot_usage")
    slot_map = stored(sharding.rebalance(sharding.first_map(spark, SHARDS), usage, SHARDS), "slot_map")
    return sharding.assign(rows, slot_map, usage).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("vslot").alias("virtual_slot"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text."""
    return bpe_automaton.digest_documents(documents(spark, base_dir), vocabulary_path())


def _held_out() -> Column:
    """One document in four, chosen by its id, never teaches a classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").where(~_held_out())


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether it reaches 0.7."""
    stats = stored(text_statistics(documents(spark, base_dir)).select("doc_id", "shape"), "text_stats")
    model = quality_classifier.fit_quality(stats, training_labels(spark, base_dir))
    return (stats.withColumn("score", quality_classifier.score_statistics(model)("shape"))
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    stats = stored(text_statistics(documents(spark, base_dir)), "rule_stats")
    forest = quality_forest.fit_forest(stats, read_table(spark, base_dir, "labels"))
    return quality_forest.judge(stats, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "anomaly")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the item and the words in common."""
    return decontamination.find_leaks(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in documents, by paragraph and licence family."""
    return licence_scan.find_licences(documents(spark, base_dir))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(documents(spark, base_dir))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page in WARC bundles and list the records read back from them."""
    pages = read_table(spark, base_dir, "pages")
    index = warc_bundles.write_bundles(pages, warc_bundles.archive_folder(pages))
    return warc_bundles.read_records(index, payloads=False).drop("payload")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = documents(spark, base_dir)
    return pii_tagger.find_personal_data(docs, pii_tagger.fit_tagger(docs))


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the passages that occur elsewhere too; half characters at cuts become U+FFFD."""
    return suffix_dedup.remove_repeats(documents(spark, base_dir)).withColumn(
        "kept", F.make_valid_utf8(F.col("kept").cast("string"))).withColumnRenamed("kept", "text")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    return source_mixing.mix_sources(documents(spark, base_dir))


def source_divergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the sources of each language, by pairs and by terms."""
    return source_divergence.audit_sources(documents(spark, base_dir))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents weighed by their likeness to the benchmark, and the tenth that is drawn."""
    return importance_sampling.resample(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
