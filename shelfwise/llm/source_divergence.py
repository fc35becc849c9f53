"""How the sources of a language differ in their terms, pair by pair and term by term.

Equal texts of a language are counted per source and split into terms once. Every source
then gives each kept term a smoothed share of its words, in billionths. Most terms are
missing from most sources, where their share is the same small number; so the sum over all
terms of two sources follows from three sparse parts: terms of the first, terms of the
second, and a correction for those that both hold. All sums are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.terms import LETTER_TERMS, split_terms

LEAST_DOCUMENTS = 3
TOP_TERMS = 200


def share(n: Column, size: Column) -> Column:
    """1 + floor(10**9 * (n + 1) / size), three digits at a time so that no product overflows."""
    div = lambda a: F.call_function("div", a, size)
    first = (n + 1) * 1000
    second = (first % size) * 1000
    return 1 + div(first) * 1_000_000 + div(second) * 1000 + div((second % size) * 1000)


def gap(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / q)"""
    return F.call_function("div", (p - q) * (p - q), q)


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language with its number of rows per source.

    The text itself is shuffled once, after equal ones of a task have been merged.
    """
    keyed = docs.withColumn("digest", F.sha2("text", 256))
    copies = (keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    return (keyed.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
            .join(copies, ["lang", "digest"]).select("lang", "text", "copies"))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over a batch."""
    for batch in batches:
        lang, texts, copies = batch.columns
        rows, terms = split_terms(texts, LETTER_TERMS)
        if not len(rows):
            continue
        found, times = np.unique(rows * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
        row, term = np.divmod(found, len(terms.dictionary))
        # Repeat the terms of a text for every source that holds it.
        sources = pc.list_value_length(copies).to_numpy(zero_copy_only=False).astype(np.int64)
        begin = np.cumsum(sources) - sources
        of = np.repeat(np.arange(len(row)), sources[row])
        within = np.arange(len(of)) - np.repeat(np.cumsum(sources[row]) - sources[row], sources[row])
        copy = begin[row[of]] + within
        held = copies.flatten()
        n = held.field("n").to_numpy()[copy]
        source = held.field("source").dictionary_encode()
        sums = pa.table({"lang": lang.dictionary_encode().indices.take(pa.array(row[of])), "source": source.indices.take(pa.array(copy)),
                         "term": term[of], "n": n * times[of], "docs": n}).group_by(
            ["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")]).combine_chunks()
        column = lambda name: sums[name].combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary_encode().dictionary.take(column("lang")), source.dictionary.take(column("source")),
             terms.dictionary.take(column("term")), column("n_sum"), column("docs_sum")],
            names=["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame) -> DataFrame:
    """Terms in at least three documents of a language: ``n`` there and ``held``, its count per source.

    Counts arrive summed over a batch of texts, so that even the most frequent term brings few
    rows to its task. Dealt by term, they move once for both sums.
    """
    counts = collapsed_texts(docs).mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    return (counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                         F.collect_list(F.struct("source", "n")).alias("held"))
            .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))


def _pair_sums(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every two sources of a language: the gaps of their shares, summed over all kept terms."""
    size = lambda source: F.col("sizes")[source]
    none = F.lit(0).cast("long")
    # Terms by how often a source has them: those with equal counts have equal shares.
    alike = terms.select("lang", F.explode("held").alias("a")).groupBy("lang", "a.source", "a.n").agg(F.count("*").alias("terms"))
    others = groups.select("lang", F.explode("sizes").alias("other", "other_size"), "sizes", "n_terms")
    one = (alike.join(others, "lang").where("source != other")
           .withColumns({"p": share(F.col("n"), size(F.col("source"))), "p0": share(none, size(F.col("source"))),
                         "q0": share(none, F.col("other_size"))}))
    p, p0, q0 = F.col("p"), F.col("p0"), F.col("q0")
    first = one.groupBy("lang", "source", "other").agg(F.sum(F.col("terms") * (gap(p, q0) - gap(p0, q0))).alias("value"))
    second = one.groupBy("lang", F.col("other").alias("source"), F.col("source").alias("other")).agg(
        F.sum(F.col("terms") * (gap(q0, p) - gap(q0, p0))).alias("value"))
    both = (terms.join(groups, "lang").select("lang", "sizes", "held", F.explode("held").alias("a"))
            .select("lang", "sizes", "a", F.explode("held").alias("b")).where("a.source != b.source")
            .select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("other"),
                    share(F.col("a.n"), size(F.col("a.source"))).alias("p"), share(none, size(F.col("a.source"))).alias("p0"),
                    share(F.col("b.n"), size(F.col("b.source"))).alias("q"), share(none, size(F.col("b.source"))).alias("q0"))
            .groupBy("lang", "source", "other")
            .agg(F.sum(gap(p, F.col("q")) - gap(p, q0) - gap(p0, F.col("q")) + gap(p0, q0)).alias("value")))
    absent = (others.select("lang", "other", "other_size", "n_terms", F.explode("sizes").alias("source", "size"))
              .where("source != other").select("lang", "source", "other", (
                  F.col("n_terms") * gap(share(none, F.col("size")), share(none, F.col("other_size")))).alias("value")))
    return (absent.unionByName(first).unionByName(second).unionByName(both)
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    Terms are runs of letters, A to Z lower-cased, and of all characters beyond ASCII. For
    every source of a language, part ``pair`` lists each other source by the size of the
    difference, and part ``term`` the ``TOP_TERMS`` terms that it uses more than the language
    as a whole. Missing texts, languages and sources count as empty strings. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``, ties in the order of their bytes.

    The table of groups has one row per language with a number for each source. It is far
    smaller than the result, which has a row for every two sources.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = stored(kept_terms(docs), "kept_terms")
    of_lang = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("n_words"))
    words = terms.select("lang", F.explode("held").alias("a")).groupBy("lang", "a.source").agg(F.sum("a.n").alias("words"))
    # Sizes are at least 1, which matters only where no term is kept.
    size = lambda n: F.greatest(F.coalesce(F.col(n), F.lit(0)) + F.coalesce("n_terms", F.lit(0)), F.lit(1))
    groups = stored(docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(of_lang, "lang", "left")
                    .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", size("words")))).alias("sizes"),
                                         F.first(size("n_words")).alias("size"),
                                         F.first(F.coalesce("n_terms", F.lit(0))).alias("n_terms")), "source_sizes")
    pairs = _pair_sums(terms, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    own = (terms.join(groups, "lang").select("lang", "term", "n", "size", "sizes", F.explode("held").alias("a"))
           .select("lang", "a.source", F.lit("term").alias("part"), F.col("term").alias("item"),
                   share(F.col("a.n"), F.col("sizes")[F.col("a.source")]).alias("p"), share(F.col("n"), F.col("size")).alias("q"))
           .where("p > q").select("lang", "source", "part", "item", gap(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(own).where(F.col("rank") <= TOP_TERMS))
