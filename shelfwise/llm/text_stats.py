"""Statistics of whole texts that quality rules and classifiers judge documents by."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_arrays import Block, blocks, mix, repeated, windows

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Scale-free measures of a text, in the order of the ``shape`` array.
MEASURES = ["log_words", "word_length", "word_length_spread", "symbols_per_word", "upper_share",
            "mark_share", "digit_share", "distinct_word_share", "repeat_word_share",
            "dup_line_share", "words_per_line", "next_word_same"]

SCHEMA = ", ".join(f"{name} long" for name in COUNTS) + ", shape array<double>"


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL = _flags(SYMBOLS)
_UPPER = _flags(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _flags(b"0123456789")
_MARK = _flags(b"!?.,;:")
_CONTINUES = _flags(bytes(range(0x80, 0xC0)))  # bytes of UTF-8 that begin no character


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts and the ``shape`` measures of every text of a block."""
    n = len(block)
    words = block.words()
    lines = block.lines(words)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))  # equal words of two documents differ
    per_doc = lambda flags, spans: np.bincount(spans.doc[flags], minlength=n)[:n]

    lengths = words.end - words.start
    inner = np.flatnonzero(_CONTINUES[block.data])
    if len(inner):
        lengths = lengths - (np.searchsorted(inner, words.end) - np.searchsorted(inner, words.start))
    n_words = np.diff(words.bounds)
    word_chars = np.bincount(words.doc, lengths, n).astype(np.int64)

    line_keys = lines.hash ^ salt[lines.doc]
    first = np.zeros(len(line_keys), bool)
    first[np.unique(line_keys, return_index=True)[1]] = True
    n_dup_lines = per_doc(~first, lines)

    keys, at = windows(words, 3)
    again = at[repeated(keys ^ salt[words.doc[at]])]
    covered = np.zeros(len(words.hash) + 3, bool)
    for k in range(3):
        covered[again + k] = True
    n_repeat_words = per_doc(covered[:len(words.hash)], words)

    once = ~repeated(words.hash ^ salt[words.doc])
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])

    some = np.maximum(n_words, 1)
    mean = word_chars / some
    spread = np.sqrt(np.maximum(np.bincount(words.doc, lengths.astype(float) ** 2, n) / some - mean ** 2, 0))
    chars = np.maximum(word_chars, 1)
    n_symbols = block.count(_SYMBOL)
    n_lines = np.diff(lines.bounds)
    shape = np.column_stack([
        np.log1p(n_words), mean, spread, n_symbols / some, block.count(_UPPER) / chars,
        block.count(_MARK) / some, block.count(_DIGIT) / chars, per_doc(once, words) / some, n_repeat_words / some,
        n_dup_lines / np.maximum(n_lines, 1), np.log1p(n_words / np.maximum(n_lines, 1)),
        per_doc(same, words) / some])
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "shape": shape}


def shapes_of(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for every text of an Arrow column."""
    found = [measure(block)["shape"] for block in blocks(texts)]
    return np.concatenate(found) if found else np.empty((0, len(MEASURES)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            stats = measure(block)
            shape = np.ascontiguousarray(stats.pop("shape"))
            ends = np.arange(0, shape.size + 1, shape.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)),
                 *(pa.array(np.asarray(v, np.int64)) for v in stats.values()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(shape.ravel()))],
                names=["doc_id", *stats, "shape"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and shape measures of every whole text, one narrow row per row of ``docs``.

    Reads ``doc_id`` and ``text`` only; other columns are ignored. Null and empty texts
    get zeros. Repeated rows are measured once each.

    A word is a run of characters other than ASCII white space. ``word_chars`` counts
    characters in words, ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` the
    lines with a word that equal an earlier line of the text, ``n_repeat_words`` the
    words inside a three-word window that the text holds at least twice.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measured, "doc_id long, " + SCHEMA)
