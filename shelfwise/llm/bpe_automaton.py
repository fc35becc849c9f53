"""Byte-pair encoding with a compiled tokenization automaton instead of a merge loop.

The automaton reads tokens, and accepts a path exactly if byte-pair merging would leave
its tokens as they are. It begins with one state, in which every single symbol can follow.
Each merge (x, y), in order, adds its gadget: an arc for the joined token wherever there
is one for x, leading to a state like that behind y; and it takes the arc for y from the
state behind x. The result is a table of states and tokens, compiled once a process.

A word has one accepted path. It is found from left to right: the path of each prefix
ends in the one token that fits the text and has an arc from the path before it. All
distinct words of a block take each step together as lookups in the table.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_arrays import Block, blocks

WORD_END = "</w>"
ENCODE_BYTES = 1 << 22
KNOWN_WORDS = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take
    the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class ArcTable:
    """States of the automaton, and the tokens that can be read in each.

    Every token that does not end a word leads to a state of its own, ``state[token]``.
    ``rows[kind[token]]`` has one bit for each state in which the token can be read.
    """

    def __init__(self, symbols: list[int], merges: list[tuple[int, int, int]], size: int):
        """``symbols``: those inside a word, then those at its end. ``merges``: x, y and the joined token."""
        inner = symbols[:len(symbols) // 2]
        # A joined token behaves as y did when they merged, so its state is put right behind
        # that of y. What a later merge takes from y's state then covers a range of states.
        following = dict(zip(inner, [*inner[1:], -1]))
        stops = []
        for x, y, joined in merges:
            if y in following:
                following[joined], following[y] = following[y], joined
            stops.append(following.get(x, -1))
        self.state = np.zeros(size, np.int64)
        place, token = {-1: len(following)}, inner[0]
        while token != -1:
            self.state[token] = place[token] = len(place) - 1
            token = following[token]
        arcs = [0] * size
        for symbol in symbols:
            arcs[symbol] = (1 << len(following)) - 1
        #: Merges whose parts can meet; the others never happen.
        self.used = []
        for (x, y, joined), stop in zip(merges, stops):
            if x in place and arcs[y] >> place[x] & 1:
                arcs[y] &= ~((1 << place[stop]) - (1 << place[x]))
                arcs[joined] = arcs[x]
                self.used.append((x, y, joined))
        kinds: dict[int, int] = {}
        self.kind = np.array([kinds.setdefault(row, len(kinds)) for row in arcs])
        width = len(following) // 8 + 1
        self.rows = np.frombuffer(b"".join(row.to_bytes(width, "little") for row in kinds), np.uint8).reshape(-1, width)

    def has_arc(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether token y can be read right behind token x."""
        state = self.state[x]
        return (self.rows[self.kind[y], state >> 3] >> (state & 7) & 1).astype(bool)


class Automaton:
    """Arcs and text of every token of a vocabulary with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.labels = np.full(size, "", object)
        for token, at in vocab.items():
            self.labels[at] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, at in self.special.items():
            self.labels[at] = token
        self.numbers = np.array([str(k) for k in range(size)], object)
        characters = byte_characters()
        #: Token of each byte inside a word, then of each byte at a word's end.
        self.symbols = np.array([vocab[c + end] for end in ("", WORD_END) for c in characters])
        spelled = {int(token): (int(token),) for token in self.symbols}
        joins = {}
        for merge in merges:
            x, y = merge.split(" ") if isinstance(merge, str) else merge
            joins.setdefault(vocab[x + y], (vocab[x], vocab[y]))
        self.table = ArcTable(self.symbols.tolist(), [(x, y, joined) for joined, (x, y) in joins.items()], size)
        for x, y, joined in self.table.used:
            spelled[joined] = spelled[x] + spelled[y]
        self.length = np.ones(size, np.int64)
        self._spell(spelled)

    def _spell(self, spelled: dict[int, tuple[int, ...]]) -> None:
        """A tree of symbol sequences, to find the tokens that begin at a place in a text."""
        nodes, ends = {}, {}
        for token, sequence in spelled.items():
            self.length[token] = len(sequence)
            node = 0
            for symbol in sequence:
                node = nodes.setdefault(node << 32 | symbol, len(nodes) + 1)
            ends[node] = token
        self.step_keys = np.array(sorted(nodes))
        self.step_nodes = np.array([nodes[k] for k in self.step_keys.tolist()])
        self.token_of = np.full(len(nodes) + 1, -1)
        self.token_of[list(ends)] = list(ends.values())

    def paths(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every word, back to back, and how many each word has."""
        last = np.full(len(symbols), -1)  # last token of the path up to and with this symbol
        order = np.argsort(-lengths, kind="stable")
        begin, count = starts[order], lengths[order]
        for j in range(int(count[0]) if len(count) else 0):
            here = begin[:np.searchsorted(-count, -j, side="left")] + j
            stop = begin[:len(here)] + count[:len(here)]
            before = last[here - 1] if j else None
            node, at = np.zeros(len(here), np.int64), here
            while len(at):
                keys = node << 32 | symbols[at]
                found = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
                alive = self.step_keys[found] == keys
                node = self.step_nodes[found]
                token = self.token_of[node]
                fits = np.flatnonzero(alive & (token >= 0) & (last[at] < 0))
                if j:
                    fits = fits[self.table.has_arc(before[fits], token[fits])]
                last[at[fits]] = token[fits]
                alive &= at + 1 < stop
                node, at, stop = node[alive], at[alive] + 1, stop[alive]
                before = before[alive] if j else None
        # Back from each word's end, token by token.
        ends, at = np.zeros(len(symbols), bool), starts + lengths - 1
        left = lengths.copy()
        while len(at):
            ends[at] = True
            size = self.length[last[at]]
            left, at = left - size, at - size
            left, at = left[left > 0], at[left > 0]
        counts = np.diff(np.concatenate([[0], np.cumsum(ends)])[np.append(starts, len(symbols))])
        return last[ends], counts


#: How lower-cased text splits into the pieces that are encoded one by one; line feeds
#: stand between the words of a batch.
_PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class WordEncoder:
    """Encodes words between ASCII white space as the vocabulary's own tokenizer does."""

    def __init__(self, path: str):
        self.automaton = Automaton(path)
        special = "|".join(regex.escape(t) for t in self.automaton.special)
        self._special = regex.compile(f"({special})") if special else None
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._begin, self._count = np.empty(0, np.int64), np.empty(0, np.int64)
        self._tokens = np.empty(0, np.int32)

    def look_up(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token pool, and where in it the ids of each word begin and how many there are.

        ``hashes`` are sorted and distinct. Words seen before are not encoded again; after
        ``KNOWN_WORDS`` of them the memory starts afresh, which changes no result.
        """
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        if len(self._known):
            at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
            new = np.flatnonzero(self._known[at] != hashes)
        else:
            new = np.arange(len(hashes))
        if len(new):
            tokens, bounds = self.encode([word(k) for k in new.tolist()])
            known = np.concatenate([self._known, hashes[new]])
            order = np.argsort(known, kind="stable")
            self._known = known[order]
            self._begin = np.concatenate([self._begin, bounds[:-1] + len(self._tokens)])[order]
            self._count = np.concatenate([self._count, np.diff(bounds)])[order]
            self._tokens = np.concatenate([self._tokens, tokens.astype(np.int32)])
        at = np.searchsorted(self._known, hashes)
        return self._tokens, self._begin[at], self._count[at]

    def pieces(self, words: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct pieces of all words, the pieces in order, and the word of each.

        A piece below zero is a special token: -1 - its id.
        """
        text = b"\n".join(words).decode("utf-8", "replace")
        parts = self._special.split(text) if self._special else [text]
        index: dict[str, int] = {"\n": 0}
        order: list[int] = []
        for k, part in enumerate(parts):
            if k % 2:
                order.append(-1 - self.automaton.special[part])
                continue
            # Lower case letter by letter: sigma has no special form at a word's end.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            order += [index.setdefault(piece, len(index)) for piece in _PIECES.findall(plain)]
        at = np.array(order, np.int64)
        breaks = at == 0
        return list(index)[1:], at[~breaks] - (at[~breaks] > 0), np.cumsum(breaks)[~breaks]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, back to back, and the bounds of each word's ids."""
        distinct, at, word = self.pieces(words)
        data = [piece.encode() for piece in distinct]
        lengths = np.array([len(d) for d in data], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        symbols = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
        symbols[starts[1:] - 1] += 256
        tokens, counts = self.automaton.paths(self.automaton.symbols[symbols], starts[:-1], lengths)
        # Special tokens are appended as pieces of one token each.
        special = np.flatnonzero(at < 0)
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        piece = np.where(at < 0, len(distinct), at)
        begin, count = first[piece], np.append(counts, 1)[piece]
        begin[special] += np.arange(len(special))
        tokens = np.concatenate([tokens, -1 - at[special]])
        per_word = np.bincount(word, count, len(words)).astype(np.int64)
        return tokens[ragged(begin, count)], np.concatenate([[0], np.cumsum(per_word)])


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices begin, begin + 1, ... of every range, one range after the other."""
    before = np.cumsum(count) - count
    return np.repeat(begin - before, count) + np.arange(int(count.sum()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, compiled once per worker process."""
    return WordEncoder(path)


def encode_block(encoder: WordEncoder, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, back to back, and the bounds of each text's ids."""
    words = block.words()
    hashes, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    pool, begin, count = encoder.look_up(hashes, lambda k: block.data[start[k]:end[k]].tobytes())
    count = count[inverse]
    ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    return pool[ragged(begin[inverse], count)], ends[words.bounds]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, as ``doc_id`` and an array ``ids``.

    ``vocabulary`` is the path of a tokenizer file with word ends, readable on every
    executor. Null and empty texts have no tokens. Repeated rows are encoded once each;
    other columns are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for block in blocks(batch.column(1), ENCODE_BYTES):
                ids, bounds = encode_block(encoder, block)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encoded, "doc_id long, ids array<int>")


def decode(encoder: WordEncoder, ids: np.ndarray) -> str:
    """The labels of the path's arcs, with a space between tokens."""
    return " ".join(encoder.automaton.labels[ids].tolist())


def digest_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode it again, and return token counts and digests of both.

    ``ids_sha256`` is taken over the decimal ids with a space between them,
    ``decoded_sha256`` over the decoded text. Ids stay in the task that makes them.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for block in blocks(batch.column(1), ENCODE_BYTES):
                ids, bounds = encode_block(encoder, block)
                texts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(bounds)),
                     pa.array([sha(" ".join(encoder.automaton.numbers[t].tolist())) for t in texts]),
                     pa.array([sha(decode(encoder, t)) for t in texts])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
