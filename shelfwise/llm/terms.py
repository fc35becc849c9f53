"""Terms of whole texts as Arrow arrays, split at bytes and encoded once per batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def folding(members: str) -> np.ndarray:
    """A table that keeps the ASCII ``members`` and all other characters beyond ASCII.

    Upper-case letters become lower-case ones, and every other byte a space.
    """
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    for letter in members.encode():
        table[letter] = ord(chr(letter).lower())
    return table


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LETTER_TERMS = folding(LETTERS)
LETTER_AND_DIGIT_TERMS = folding(LETTERS + "0123456789")


def split_terms(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The terms of all texts in order: the row of each, and the terms as a dictionary array.

    A null text has none.
    """
    valid, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.empty(0, np.int64), pa.array([], pa.string()).dictionary_encode()
    folded = type(texts).from_buffers(len(texts), offsets, pa.py_buffer(np.take(table, np.frombuffer(data, np.uint8))),
                                      valid, -1, texts.offset)
    parts = pc.ascii_split_whitespace(folded)
    terms, rows = parts.flatten(), pc.list_parent_indices(parts)
    some = pc.greater(pc.binary_length(terms), 0)
    return rows.filter(some).to_numpy().astype(np.int64), terms.filter(some).dictionary_encode()
