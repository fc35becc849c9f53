"""Finds benchmark passages in documents, also where some words were replaced.

A spaced seed hashes only some of the words in a short window, so replaced words at the
other places do not hide it. The masks below hit every overlap of 13 or more equal words
in which at most a fifth was replaced. Seeds of the benchmark fill a Bloom filter of fixed size that every task
holds; what passes it is joined with the benchmark's seeds, and the words around each
joined seed are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.text_arrays import Spans, blocks, mix

#: Places of a window whose words count. Together they leave no gap for an overlap of
#: MIN_WORDS equal words with MAX_REPLACED_PERCENT replaced, wherever these stand.
MASKS = ["111000111", "1011000111", "1111011", "1111000100111"]
MIN_WORDS = 13
MAX_REPLACED_PERCENT = 20
REACH = 64  # words compared on both sides of a hit
FILTER_BITS = 1 << 25

_CARED = [np.flatnonzero(np.array(list(mask)) == "1") for mask in MASKS]
_U = np.uint64


def seeds(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every masked window within one text."""
    found, places = [], []
    for k, cared in enumerate(_CARED):
        n = len(words.hash) - int(cared[-1])
        if n <= 0:
            continue
        total = np.full(n, k + 1, _U)
        for at in cared:
            total = total * _U(0x9E3779B97F4A7C15) + words.hash[at:at + n]
        inside = np.flatnonzero(words.doc[:n] == words.doc[int(cared[-1]):])
        found.append(mix(total[inside]))
        places.append(inside)
    if not found:
        return np.empty(0, _U), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(places)


def _filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes & _U(FILTER_BITS - 1)).astype(np.int64),
            ((hashes >> _U(32)) & _U(FILTER_BITS - 1)).astype(np.int64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of every benchmark item, and its seeds with their places."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = block.words(fold=True)
            hashes, at = seeds(words)
            order = np.argsort(at, kind="stable")
            hashes, at = hashes[order], at[order]
            bounds = np.searchsorted(at, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), _lists(words.hash, words.bounds),
                 _lists(hashes, bounds), _lists(at - words.bounds[words.doc[at]], bounds)],
                names=["item_id", "item_words", "seeds", "places"])


def _stretches(bits: np.ndarray):
    """Stretches of words around the seeds of a text that pass the filter."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(bits).view(bool)
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = block.words(fold=True)
                hashes, at = seeds(words)
                one, two = _filter_places(hashes)
                hit = np.flatnonzero(held[one])
                hit = hit[held[two[hit]]]
                if not len(hit):
                    continue
                hit = hit[np.argsort(at[hit], kind="stable")]
                hashes, at = hashes[hit], at[hit]
                doc = words.doc[at]
                begins = np.flatnonzero(np.append(True, (np.diff(at) > REACH) | (np.diff(doc) > 0)))
                ends = np.append(begins[1:], len(at))
                first = np.maximum(at[begins] - REACH, words.bounds[doc[begins]])
                last = np.minimum(at[ends - 1] + REACH, words.bounds[doc[begins] + 1])
                parts = [words.hash[a:b] for a, b in zip(first, last)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + doc[begins])),
                     pa.array(first - words.bounds[doc[begins]]),
                     _lists(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])),
                     _lists(hashes, np.append(begins, len(at))),
                     _lists(at - np.repeat(first, ends - begins), np.append(begins, len(at)))],
                    names=["doc_id", "first_word", "words", "seeds", "places"])
    return rows


def _best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """First word, end and equal words of the best overlap; item word k meets word k + shift.

    The best overlap has the most equal words among those that begin and end with one and
    in which at most ``MAX_REPLACED_PERCENT`` percent differ on the way.
    """
    begin, end = max(0, shift), min(len(words), len(item) + shift)
    equal = words[begin:end] == item[begin - shift:end - shift]
    same = np.flatnonzero(equal)
    if not len(same):
        return 0, 0, 0
    # A stretch is good if the score has not fallen from its begin to its end.
    score = np.append(0, np.cumsum(np.where(equal, MAX_REPLACED_PERCENT, MAX_REPLACED_PERCENT - 100)))
    lowest = np.minimum.accumulate(score)
    first = np.searchsorted(-lowest, -score[same + 1])  # earliest begin for each end
    first = np.searchsorted(same, first)  # its first equal word
    count = np.arange(1, len(same) + 1) - first
    best = int(np.argmax(count))
    return begin + int(same[first[best]]), begin + int(same[best]) + 1, int(count[best])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            item = np.array(row["item_words"])
            begin, end, equal = _best_overlap(np.array(row["words"]), item, row["shift"])
            if equal >= min(MIN_WORDS, len(item)):
                rows.append((row["doc_id"], row["item_id"], row["first_word"] + begin,
                             row["first_word"] + end, equal, len(item)))
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], batch.schema.field("item_id").type),
             *(pa.array(c, pa.int64()) for c in columns[2:])],
            names=["doc_id", "item_id", "begin_word", "end_word", "equal_words", "item_words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps between documents and benchmark items, the longest of each pair.

    Returns ``doc_id``, ``item_id``, the word range in the document, how many words are
    equal and how many the item has. An overlap counts from 13 equal words on (A-Z
    lower-cased) with at most a fifth replaced. Items of fewer than seven words, and null
    or empty texts on either side, match nothing. Repeated rows give one result, and so do
    all rows without an id together.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = stored(benchmark.select("item_id", "text").mapInArrow(
        _item_words, f"item_id {item_type}, item_words array<long>, seeds array<long>, places array<long>"),
        "benchmark_words")
    keyed = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    # Distinct places of the filter: at most FILTER_BITS numbers, however large the benchmark.
    low, high = F.lit(FILTER_BITS - 1), F.shiftrightunsigned("seed", 32)
    places = (keyed.select(F.explode(F.array(F.col("seed").bitwiseAND(low), high.bitwiseAND(low))).alias("at")).distinct()
              .toArrow()["at"].to_numpy())
    held = np.zeros(FILTER_BITS, bool)
    held[places] = True
    hits = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _stretches(np.packbits(held)),
        "doc_id long, first_word long, words array<long>, seeds array<long>, places array<long>"), "seed_hits")
    pairs = (hits.select("doc_id", "first_word", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
             .select("doc_id", "first_word", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
             .join(keyed, "seed")
             .select("doc_id", "first_word", "item_id", (F.col("place") - F.col("item_place")).cast("int").alias("shift"))
             .distinct())
    compared = (pairs.join(hits.select("doc_id", "first_word", "words"), ["doc_id", "first_word"])
                .join(items.select("item_id", "item_words"), "item_id")
                .select("doc_id", "first_word", "words", "item_id", "item_words", "shift"))
    leaks = compared.mapInArrow(_verified, f"doc_id long, item_id {item_type}, begin_word long, "
                                           "end_word long, equal_words long, item_words long")
    best = F.max_by(F.struct("begin_word", "end_word", "equal_words", "item_words"),
                    F.struct("equal_words", -F.col("begin_word")))
    return leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
