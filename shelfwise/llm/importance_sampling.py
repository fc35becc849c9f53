"""Draws the documents that resemble a target collection, by hashed word statistics.

Every word, and if wanted every pair of neighbouring words, falls into one of some thousand
buckets by its CRC-32. How much more often the target fills a bucket than the corpus is that
bucket's gain; a document's mean gain, with seeded noise, decides whether it is drawn.

Most words of a corpus are few and frequent. Their checksums, from which the checksum of a
pair goes on, and the buckets of the most frequent pairs are worked out once and sent to all
tasks; rarer features are hashed where they occur. Both ways give the same buckets.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.terms import LETTER_AND_DIGIT_TERMS, split_terms
from shelfwise.operators.ordering import number_rows

HEAD = 20_000  # frequent words, and frequent pairs, whose checksums every task gets
HEAD_BYTES = 64  # longer words are never among them, which bounds what is sent


@dataclass
class Head:
    """Checksums of frequent words, and buckets of frequent pairs by the places of their words."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray  # first place * number of words + second place, sorted
    pair_buckets: np.ndarray


def _pairs(rows: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring words of one text: the text and ``first * n + second``."""
    same = np.flatnonzero(rows[1:] == rows[:-1])
    return rows[same], codes[same] * n + codes[same + 1]


def _frequent(longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms = split_terms(batch.column(0), LETTER_AND_DIGIT_TERMS)
            words, codes = terms.dictionary, terms.indices.to_numpy().astype(np.int64)
            short = pc.less_equal(pc.binary_length(words), HEAD_BYTES).to_numpy(zero_copy_only=False)
            features = [np.column_stack(np.unique(codes, return_counts=True))]
            if longest == 2:
                features.append(np.column_stack(np.unique(_pairs(rows, codes, len(words))[1], return_counts=True)))
            for length, found in enumerate(features, 1):
                first, second = (found[:, 0], found[:, 0]) if length == 1 else np.divmod(found[:, 0], max(len(words), 1))
                found, first, second = (part[short[first] & short[second]] for part in (found, first, second))
                top = np.argsort(-found[:, 1], kind="stable")[:HEAD]
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(first[top])), words.take(pa.array(second[top])) if length == 2 else pa.nulls(len(top), pa.string()),
                     pa.array(found[top, 1])], names=["first", "second", "n"])
    return count


def frequent_features(docs: DataFrame, longest: int) -> Head:
    """The about ``HEAD`` most frequent words and pairs of all texts.

    Every batch of texts reports its own most frequent ones. What is missed or taken too
    many costs time only: buckets never depend on the choice.
    """
    counts = (docs.select("text").mapInArrow(_frequent(longest), "first string, second string, n long")
              .groupBy("first", "second").agg(F.sum("n").alias("n")))
    top = lambda rows: rows.orderBy(F.desc("n"), "first", "second").select("first", "second").limit(HEAD).toArrow()
    words = top(counts.where("second is null"))["first"].combine_chunks()
    states = np.array([zlib.crc32(word.encode()) for word in words.to_pylist()], np.int64)
    if longest == 1:
        return Head(words, states, np.empty(0, np.int64), np.empty(0, np.int64))
    pairs = top(counts.where("second is not null"))
    first, second = (pc.index_in(pairs[name], words).to_pylist() for name in ("first", "second"))
    known = sorted((a * len(words) + b, zlib.crc32(b" " + words[b].as_py().encode(), int(states[a])))
                   for a, b in zip(first, second) if a is not None and b is not None)
    keys, checksums = np.array(known, np.int64).reshape(-1, 2).T
    return Head(words, states, keys, checksums)


def _checksums(texts: pa.Array, head: Head, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the text and checksum of each feature, text by text."""
    rows, terms = split_terms(texts, LETTER_AND_DIGIT_TERMS)
    words, codes = terms.dictionary, terms.indices.to_numpy().astype(np.int64)
    n_words = np.bincount(rows, minlength=len(texts))
    place = pc.fill_null(pc.index_in(words, head.words), -1).to_numpy().astype(np.int64)
    states = np.where(place >= 0, head.states[place] if len(head.states) else 0, 0)
    rare = np.flatnonzero(place < 0)
    states[rare] = [zlib.crc32(word.encode()) for word in words.take(pa.array(rare)).to_pylist()]
    if longest == 1:
        return n_words, rows, states[codes]
    of, pairs = _pairs(rows, codes, len(words))
    distinct, back = np.unique(pairs, return_inverse=True)
    first, second = np.divmod(distinct, max(len(words), 1))
    key = np.where((place[first] >= 0) & (place[second] >= 0), place[first] * len(head.words) + place[second], -1)
    at = np.minimum(np.searchsorted(head.pairs, key), max(len(head.pairs) - 1, 0))
    known = head.pairs[at] == key if len(head.pairs) else np.zeros(len(key), bool)
    found = np.where(known, head.pair_buckets[at] if len(head.pairs) else 0, 0)
    rare = np.flatnonzero(~known)
    found[rare] = [zlib.crc32(b" " + word.encode(), int(state))
                   for word, state in zip(words.take(pa.array(second[rare])).to_pylist(), states[first[rare]])]
    rows, sums = np.concatenate([rows, of]), np.concatenate([states[codes], found[back]])
    order = np.argsort(rows, kind="stable")
    return n_words, rows[order], sums[order]


def feature_buckets(docs: DataFrame, head: Head, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of every feature of each text."""
    sent = docs.sparkSession.sparkContext.broadcast(head)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, rows, sums = _checksums(batch.column(1), sent.value, longest)
            ends = np.append(0, np.cumsum(np.bincount(rows, minlength=batch.num_rows)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sums % buckets, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), lists],
                                             names=["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        hashed, "doc_id long, n_words long, buckets array<int>")


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    # One row for each bucket reaches the driver.
    for row in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(share in the target / share in the corpus)) of each bucket, counts raised by one."""
    n, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weigh all documents by their likeness to ``target`` and draw ``percent`` of the long enough.

    Words are runs of ASCII letters and digits, A to Z lower-cased, and all characters beyond
    ASCII; features are words and, with ``longest`` 2, pairs of neighbours joined by a space.
    Returns for every row of ``docs`` its ``doc_id``, ``n_features``, ``weight`` (mean gain in
    thousandths, 0 without features), ``score`` (weight with noise from ``seed`` and the id) and
    ``rank`` among those drawn, else null. Only texts of ``least_words`` words take part; ties go
    to the smaller id. Null texts have no features; a missing id counts as an empty one.
    """
    head = frequent_features(docs, longest)
    hashed = stored(feature_buckets(docs, head, longest, buckets), "feature_buckets")
    wanted = feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), head, longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pc.list_value_length(batch.column(2)).to_numpy().astype(np.int64)
            sums = np.append(0, np.cumsum(gains.value[batch.column(2).flatten().to_numpy()]))
            ends = np.cumsum(n)
            weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(weight)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = stored(hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))), "weighed_documents")
    able = scored.where(F.col("n_words") >= least_words)
    most = able.count() * percent // 100
    ranked = number_rows(able, [F.desc("score"), "doc_id"], name="rank", dtype="long")
    return ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
