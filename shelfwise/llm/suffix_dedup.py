"""Removes long repeated passages found by a distributed sort of text suffixes.

A passage of ``PASSAGE`` bytes that occurs twice is looked for at anchors: the place of
the least hash among the passage's first bytes. Both copies choose the same place, so only
suffixes at anchors are sorted, about one byte in a hundred and forty.

Every task sorts its suffixes into runs, one for each key range, and front-codes them: a
suffix is stored as the length it shares with the one before and the rest. The runs of a
range are merged by a tournament of losers that keeps how much each suffix shares with the
last one written, so bytes known to be equal are never compared again. Suffixes that
occur more than once mark the anchors where passages may repeat; these are compared in
full by hashes, first many passages at once and then, where they differ, one by one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import sampled, stored
from shelfwise.llm.text_arrays import Block, blocks

PASSAGE = 400
SUFFIX = 128  # bytes of each suffix that are sorted
REACH = PASSAGE - SUFFIX + 1  # places among which a passage chooses its anchor
_GRAM = 16
RANGE_BYTES = 1 << 25  # text whose suffixes make up about one key range
SAMPLE_TEXTS = 1000  # and RANGE_TEXTS more for each key range
RANGE_TEXTS = 4
LIMIT = 16  # bytes of the suffixes that divide key ranges
SALTS = 16  # tasks that share the surroundings of one core
PIECES = (16, 1)  # passages compared at once where an anchor's surroundings repeat in part
_SPANS = "key long, at long, first long, last long, core long, whole long"

_U = np.uint64


def anchors(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text long enough: its number, the anchors, and each one's first and last passage start."""
    for doc in np.flatnonzero(np.diff(block.bounds) >= PASSAGE).tolist():
        begin, end = int(block.bounds[doc]), int(block.bounds[doc + 1])
        places = np.arange(begin, end - SUFFIX + 1)
        hashes = block.range_hash(places, places + _GRAM)
        # The place breaks ties, so equal passages still choose alike.
        keys = (hashes >> _U(24) << _U(24)) | (places - begin).astype(_U) & _U(0xFFFFFF)
        n = end - begin - PASSAGE + 1
        padded = np.full(-(-(n + REACH - 1) // REACH) * REACH, ~_U(0))
        padded[:len(keys)] = keys
        table = padded.reshape(-1, REACH)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[:n], ahead[REACH - 1:REACH - 1 + n])
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], n) - 1
        low = (least[first] & _U(0xFFFFFF)).astype(np.int64)
        yield doc, first + (low - first) % (1 << 24), first, last


def _suffixes(texts: pa.Array) -> list[bytes]:
    found = []
    for block in blocks(texts):
        data = block.data.tobytes()
        for doc, at, _, _ in anchors(block):
            found += [data[k:k + SUFFIX] for k in (at + block.bounds[doc]).tolist()]
    return found


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two suffixes of which ``known`` bytes are equal."""
    if a[known:] == b[known:]:
        return len(a)
    low, high = known, len(a) - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[known:middle] == b[known:middle] else (low, middle - 1)
    return low


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Distinct sorted suffixes as shared lengths, remaining bytes, and whether each repeats."""
    shared, rest, again, before = bytearray(), [], bytearray(), None
    for suffix in suffixes:
        same = 0 if before is None else shared_length(before, suffix, 0)
        if same == SUFFIX:
            again[-1] = 1
            continue
        shared.append(same)
        rest.append(suffix[same:])
        again.append(0)
        before = suffix
    return bytes(shared), b"".join(rest), bytes(again)


def _decoded(shared: bytes, rest: bytes, again: bytes) -> Iterator[tuple[int, bytes, int]]:
    suffix, at = b"", 0
    for same, repeats in zip(shared, again):
        suffix = suffix[:same] + rest[at:at + SUFFIX - same]
        at += SUFFIX - same
        yield same, suffix, repeats


def merge_runs(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge front-coded runs; yields what each suffix shares with the one before it."""
    sources = [_decoded(*run) for run in runs]
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(source, None) for source in sources] + [None] * (size - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        one, two = heads[a], heads[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if one[0] != two[0]:  # sharing more with the last suffix written means to come first
            return (a, b) if one[0] > two[0] else (b, a)
        same = shared_length(one[1], two[1], one[0])
        if same < SUFFIX and one[1][same] > two[1][same]:
            a, b, two = b, a, one
        heads[b] = (same, two[1], two[2])
        return a, b

    losers = [0] * size
    winners = list(range(size))
    while len(winners) > 1:
        level = [play(winners[k], winners[k + 1]) for k in range(0, len(winners), 2)]
        losers[len(level):2 * len(level)] = [loser for _, loser in level]
        winners = [winner for winner, _ in level]
    top = winners[0]
    while heads[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def _name(suffix: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(suffix, digest_size=8).digest(), "little", signed=True)


def _repeated_names(table: pa.Table) -> pa.Table:
    """Names of the suffixes that occur more than once among the runs of one key range."""
    runs = list(zip(*(table[name].to_pylist() for name in ("shared", "rest", "again"))))
    names, before = [], None
    for same, suffix, again in merge_runs(runs):
        if (again or same == SUFFIX) and suffix != before:
            names.append(_name(suffix))
            before = suffix
    return pa.table({"suffix": pa.array(names, pa.int64())})


def range_limits(docs: DataFrame, texts: int, ranges: int) -> list[bytes]:
    """Beginnings of suffixes that divide all suffixes of ``texts`` texts into about equal ranges.

    They come from a sample of texts that grows with the number of ranges. It only evens
    these out; every suffix is sorted.
    """
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([s[:LIMIT] for s in _suffixes(batch.column(0))], pa.binary())], names=["suffix"])

    if ranges == 1:
        return []
    picked = docs.where(sampled(SAMPLE_TEXTS + RANGE_TEXTS * ranges, texts, "key")).select("text")
    ordered = sorted(picked.mapInArrow(beginnings, "suffix binary").toArrow()["suffix"].to_pylist())
    return sorted({ordered[k * len(ordered) // ranges] for k in range(1, ranges)}) if ordered else []


def _repeated_suffixes(docs: DataFrame) -> DataFrame:
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    limits = range_limits(docs, texts, (size or 0) // RANGE_BYTES + 1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes = sorted(_suffixes(batch.column(0)))
            at = 0
            for k, limit in enumerate([*limits, None]):
                end = len(suffixes) if limit is None else bisect_left(suffixes, limit, at)
                if end > at:
                    coded = front_code(suffixes[at:end])
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([c], pa.binary()) for c in coded)],
                                                     names=["part", "shared", "rest", "again"])
                at = end

    return (docs.select("text").mapInArrow(runs, "part int, shared binary, rest binary, again binary")
            .groupBy("part").applyInArrow(lambda table: _repeated_names(table.drop(["part"])), "suffix long"))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            data = block.data.tobytes()
            for doc, at, first, last in anchors(block):
                base = block.bounds[doc]
                whole = block.range_hash(first + base, last + base + PASSAGE) + (at - first).astype(_U)
                names = [_name(data[k:k + SUFFIX]) for k in (at + base).tolist()]
                yield _span_batch(batch.column(0)[block.first + doc].as_py(), at, first, last, np.array(names), whole)


def _span_batch(key: int, at: np.ndarray, first: np.ndarray, last: np.ndarray, core: np.ndarray,
                whole: np.ndarray) -> pa.RecordBatch:
    columns = [np.full(len(at), key), at, first, last, core.view(np.int64), whole.view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "at", "first", "last", "core", "whole"])


def _pieces(size: int):
    """Cut spans into pieces of ``size`` passages, counted from the anchor so that copies are cut alike.

    ``core`` names the bytes that all passages of a piece share, ``whole`` all its bytes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = next(blocks(batch.column(1).slice(row, 1)))
                spans = batch.column(2)[row].as_py()
                at, first, last = (np.array([s[name] for s in spans]) for name in ("at", "first", "last"))
                low = (at - last) // size
                count = (at - first) // size - low + 1
                own = np.repeat(np.arange(len(at)), count)
                near = (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + low[own]) * size
                at, far = at[own], near + size - 1
                first, last = np.maximum(first[own], at - far), np.minimum(last[own], at - near)
                yield _span_batch(batch.column(0)[row].as_py(), at, first, last,
                                  block.range_hash(at - near, at - far + PASSAGE), block.range_hash(first, last + PASSAGE))
    return cut


def _compared(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans that repeat as a whole; and, by text, those that may repeat in part.

    A span may do so if its core occurs elsewhere with other bytes around it. One span
    stands for all equal ones.
    """
    groups = stored(found.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "first", "last")).alias("one")), "passage_groups")
    mixed = groups.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    full = found.join(groups.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi").select("key", "first", "last")
    # One passage may stand in very many surroundings, so its groups are dealt over some tasks.
    mixed = mixed.select("core", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    partly = (groups.withColumn("salt", F.pmod(F.col("whole"), F.lit(SALTS)).cast("int"))
              .join(mixed, ["core", "salt"], "left_semi")).select("one.*").groupBy("key").agg(
        F.collect_list(F.struct("at", "first", "last")).alias("spans"))
    return full, partly


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode()
            edge = np.zeros(len(data) + 1, np.int64)
            if spans:
                np.add.at(edge, [s["first"] for s in spans], 1)
                np.add.at(edge, [s["last"] + PASSAGE for s in spans], -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out every byte inside a 400-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, null counts as empty, and matches never cross texts. The other
    place may lie in the same text and may overlap. Returns, for every row of ``docs``,
    ``doc_id``, sizes, the number of removed runs, and the remaining bytes with their
    digest; cuts may fall inside a character.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    repeated = stored(_repeated_suffixes(docs), "repeated_suffixes")
    found = stored(docs.select("key", "text").mapInArrow(_anchor_rows, _SPANS)
                   .join(repeated.withColumnRenamed("suffix", "core"), "core", "left_semi"), "anchors")
    # Around most anchors everything repeats as a whole. The others are compared piece by piece.
    repeats, partly = _compared(found)
    for size in PIECES:
        texts = docs.select("key", "text").join(partly, "key").dropDuplicates(["key"])
        full, partly = _compared(stored(texts.select("key", "text", "spans").mapInArrow(_pieces(size), _SPANS), "passages"))
        repeats = repeats.unionByName(full)
    spans = repeats.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
