"""Whole texts as NumPy arrays: words, lines and their hashes without Python strings.

An Arrow string column already holds its texts back to back in one buffer. The helpers
here cut that buffer into blocks small enough to stay in the processor's cache
and hash every word or line of a block with a handful of array operations. Documents are
never cut: a document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATORS = b" \t\n\v\f\r"

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SEPARATORS)] = False
_EXACT = np.random.default_rng(20_26).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            factors = np.full(max(n, BLOCK_BYTES + 1), base, _U)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


@dataclass
class Spans:
    """Stretches of a block (words or lines): document, byte range and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # spans of document d are bounds[d]:bounds[d + 1]


@dataclass
class Block:
    """Some consecutive texts of a column: their bytes and each text's byte range."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _sums: dict = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def range_hash(self, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
        """Hashes of byte ranges, each from two entries of one running sum."""
        up, down = _power_tables(len(self.data) + 1)
        if fold not in self._sums:
            sums = np.zeros(len(self.data) + 1, _U)
            values = np.take(_FOLDED if fold else _EXACT, self.data)
            np.cumsum(np.multiply(values, up[:len(self.data)], out=values), out=sums[1:])
            self._sums[fold] = sums
        sums = self._sums[fold]
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))

    def _spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the maximal runs of True, cut where documents meet."""
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.bounds] = True
        return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))

    def _described(self, start: np.ndarray, end: np.ndarray, fold: bool = False) -> Spans:
        bounds = np.searchsorted(start, self.bounds)
        doc = np.repeat(np.arange(len(self)), np.diff(bounds))
        return Spans(doc, start, end, self.range_hash(start, end, fold), bounds)

    def words(self, fold: bool = False) -> Spans:
        """Words between ASCII white space; ``fold`` hashes A-Z as a-z."""
        return self._described(*self._spans(_IN_WORD[self.data]), fold)

    def lines(self, words: Spans) -> Spans:
        """Lines between line feeds that hold at least one of the block's ``words``."""
        start, end = self._spans(self.data != 10)
        has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        return self._described(start[has_word], end[has_word])

    def count(self, members: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``members``, a table of 256 flags."""
        return np.diff(np.searchsorted(np.flatnonzero(members[self.data]), self.bounds))

    def text(self, doc: int) -> bytes:
        return self.data[self.bounds[doc]:self.bounds[doc + 1]].tobytes()


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column, null as empty, in blocks of about ``size`` bytes."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        begin, end = offsets[first], offsets[last]
        yield Block(first, data[begin:end], offsets[first:last + 1] - begin)
        first = last


def windows(spans: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first span of every run of ``width`` neighbouring spans of one document."""
    n = len(spans.hash) - width + 1
    if n <= 0:
        return np.empty(0, _U), np.empty(0, np.int64)
    total = spans.hash[:n].copy()
    for k in range(1, width):
        total = total * _U(_STEP) + spans.hash[k:k + n]
    at = np.flatnonzero(spans.doc[:n] == spans.doc[width - 1:])
    return mix(total[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs at least twice."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
