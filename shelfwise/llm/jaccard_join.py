"""Exact near-duplicate join in the metric space of Jaccard distances.

Texts are sets of five-word shingles, and one minus their Jaccard similarity is a metric.
The join works its way down to sets that must be compared:

1. Texts with equal sets count as one.
2. Two linked sets share three quarters of their shingles, so they also share a known
   number of those that come first in any common order. With widespread shingles last,
   few other sets do. Sets that share too few are alone; the others form regions.
3. Inside a region, pivots draw Voronoi cells. A set within distance a of its pivot
   can only link to sets whose distance to that pivot is at most a plus the radius, so
   sets near a border are copied to the cells behind it, and cells are joined on their
   own, down to cells where all intersections are counted at once.

A region beyond ``BLOCK_SETS`` is cut into blocks, and every pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.storage import stored
from shelfwise.llm.text_arrays import Block, blocks, mix, windows

WORDS = 5
PERCENT = 75  # least similarity of a link
BLOCK_SETS = 1500
CELL_SETS = 500
PIVOTS = 8
RARE_SETS = 48

#: Share of a set's shingles, beyond those a partner may lack, that are compared first.
LEAD = 0.15
#: A shingle is widespread if so many texts among a few thousand neighbours hold it.
SPREAD_TEXTS = 8
SPREAD_SHINGLES = 1 << 18
_PORTION = 2_000_000


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; short texts are one shingle."""
    words = block.words(fold=True)
    hashes, at = windows(words, WORDS)
    bounds = np.searchsorted(words.doc[at], np.arange(len(block) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for doc in np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < WORDS)):
        own = words.hash[words.bounds[doc]:words.bounds[doc + 1]]
        shift = np.arange(1, len(own) + 1, dtype=np.uint64) << np.uint64(56)
        sets[doc] = mix(np.bitwise_xor.reduce(mix(own ^ shift), keepdims=True) + np.uint64(len(own)))
    return sets


def fingerprint(shingles: np.ndarray) -> int:
    """One number per set; equal sets have equal ones."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _needed(n: int | np.ndarray) -> int | np.ndarray:
    """Shingles of a linked set of ``n`` that its partner is sure to hold."""
    return -(-n * PERCENT // 100)


def leading(shingles: np.ndarray, widespread: np.ndarray) -> np.ndarray:
    """The shingles of a set that come first: as many as a partner may lack, and some more."""
    n = len(shingles)
    take = min(n, n - _needed(n) + max(1, int(LEAD * n)))
    if len(widespread):
        at = np.minimum(np.searchsorted(widespread, shingles), len(widespread) - 1)
        shingles = shingles[np.argsort(widespread[at] == shingles, kind="stable")]
    return shingles[:take]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text, and rows without size for shingles that many neighbours hold."""
    pending: list[np.ndarray] = []
    seen: set[int] = set()

    def widespread() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(pending or [np.empty(0, np.uint64)]), return_counts=True)
        many = values[counts >= SPREAD_TEXTS].view(np.int64)
        none = pa.nulls(len(many), pa.int64())
        pending.clear()
        seen.clear()
        return pa.RecordBatch.from_arrays([none, none, pa.array(many)], names=["doc_id", "n_shingles", "print"])

    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = shingle_sets(block)
            prints = [fingerprint(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints, pa.int64())], names=["doc_id", "n_shingles", "print"])
            pending += [s for s, p in zip(sets, prints) if p not in seen]
            seen.update(prints)
            if sum(map(len, pending)) > _PORTION:
                yield widespread()
    yield widespread()


def _lead_rows(widespread: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = []
                for shingles in shingle_sets(block):
                    if len(shingles) and (own := fingerprint(shingles)) not in seen:
                        seen.add(own)
                        found.append((own, len(shingles), leading(shingles, widespread)))
                sizes = [len(f[2]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[2] for f in found]).view(np.int64) if found else [], pa.int64()),
                     pa.array(np.repeat([f[0] for f in found], sizes).astype(np.int64)),
                     pa.array(np.repeat([f[1] for f in found], sizes).astype(np.int32))],
                    names=["shingle", "print", "size"])
    return rows


def _shared_leads(docs: DataFrame, widespread: np.ndarray) -> DataFrame:
    """Leading shingles that at least two different sets hold, for sets that share enough."""
    rows = docs.select("text").mapInArrow(_lead_rows(widespread), "shingle long, print long, size int")
    by = Window.partitionBy("shingle")
    shared = stored(rows.withColumn("other", F.min("print").over(by) != F.max("print").over(by))
                    .where("other").drop("other").distinct(), "shared_leads")
    enough = shared.groupBy("print", "size").count().where(F.col("count") >= _least_shared()).select("print")
    return shared.join(enough, "print", "left_semi")


def _least_shared() -> Column:
    """Leading shingles a linked set shares at least; a partner may be a quarter smaller."""
    return F.greatest(F.floor(F.ceil(F.col("size") * PERCENT / 100) * LEAD), F.lit(1))


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets among the few that hold a shingle, added up over the shingles of a batch."""
    for batch in batches:
        held = batch.column(0)
        place = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
        prints, sizes, needs = (x.to_numpy() for x in held.flatten().flatten())
        found = []
        for step in range(1, RARE_SETS):
            at = np.flatnonzero(place[step:] == place[:-step])
            if not len(at):
                break
            near = 100 * np.minimum(sizes[at], sizes[at + step]) >= PERCENT * np.maximum(sizes[at], sizes[at + step])
            found.append(np.stack([at[near], at[near] + step]))
        one, two = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        a, b = np.minimum(prints[one], prints[two]), np.maximum(prints[one], prints[two])
        keys = mix(a.view(np.uint64)) + b.view(np.uint64)
        _, first, count = np.unique(keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[first]), pa.array(b[first]), pa.array(np.maximum(needs[one], needs[two])[first]), pa.array(count)],
            names=["a", "b", "need", "n"])


def _regions(shared: DataFrame) -> DataFrame:
    """Sets that may be linked, directly or through others.

    Where few sets hold a shingle, pairs are counted, and those that share too few are
    dropped. Frequent shingles count in favour of every pair. Only a set that could share
    enough of them alone is tied to the first such set that holds one; the pairs of all
    others show among the rare shingles.
    """
    held_by = shared.groupBy("shingle").agg(F.count("*").alias("sets"))
    rows = stored(shared.join(held_by.where("sets > 1"), "shingle"), "held_shingles")
    often = rows.where(F.col("sets") > RARE_SETS)
    favour = often.groupBy("print").agg(F.count("*").alias("favour"))
    alone = often.join(favour, "print").where(F.col("favour") >= _least_shared())
    ties = (alone.select("shingle", F.col("print").alias("a"))
            .join(alone.groupBy("shingle").agg(F.min("print").alias("b")), "shingle").select("a", "b"))
    rare = (rows.where(F.col("sets") <= RARE_SETS).join(favour, "print", "left")
            .withColumn("need", F.greatest(_least_shared() - F.coalesce("favour", F.lit(0)), F.lit(1)).cast("long")))
    pairs = (rare.groupBy("shingle").agg(F.collect_list(F.struct("print", "size", "need")).alias("held")).select("held")
             .mapInArrow(_paired, "a long, b long, need long, n long")
             .groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("need").alias("need")).where("n >= need"))
    return components(ties.unionByName(pairs.select("a", "b")))


# Joining sets inside a task ---------------------------------------------------------


def _intersections(values: np.ndarray, owner: np.ndarray, m: int) -> np.ndarray:
    """How many shingles each two of ``m`` sets share.

    Pairs are counted shingle by shingle where few sets hold it; what many hold is
    counted for all pairs at once by a matrix product.
    """
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(True, values[1:] != values[:-1])) - 1
    held_by = np.bincount(column)[column]
    rare = (held_by > 1) & (held_by <= RARE_SETS)
    own, place = owner[rare], column[rare]
    codes = []
    for step in range(1, RARE_SETS):
        same = np.flatnonzero(place[step:] == place[:-step])
        if not len(same):
            break
        codes.append(own[same] * m + own[same + step])  # owners rise within a shingle
    total = np.zeros(m * m, np.float32)
    for part in codes:
        at, count = np.unique(part, return_counts=True)
        total[at] += count
    total = total.reshape(m, m)
    owner = owner[held_by > RARE_SETS]
    column = np.unique(column[held_by > RARE_SETS], return_inverse=True)[1]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [begin, begin + 2048])
        held = np.zeros((m, 2048), np.float32)
        held[owner[a:b], column[a:b] - begin] = 1
        total += held @ held.T
    return total


def close_pairs(sets: list[np.ndarray], seed: int = 0) -> Iterator[tuple[int, int]]:
    """All pairs i < j of non-empty sets at least ``PERCENT`` percent similar; some may repeat."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    if m > CELL_SETS:
        radius = 1 - PERCENT / 100 + 1e-9
        far = np.empty((m, PIVOTS))
        for k, at in enumerate(np.random.default_rng(seed).choice(m, PIVOTS, replace=False)):
            common = np.bincount(owner[np.isin(values, sets[at])], minlength=m)
            far[:, k] = 1 - common / (sizes + sizes[at] - common)
        nearest = far.min(axis=1)
        # A partner's cell lies at most twice the radius further away than one's own.
        cells = [np.flatnonzero(far[:, k] <= nearest + 2 * radius) for k in range(PIVOTS)]
        if sum(len(c) ** 2 for c in cells) < 0.5 * m * m:
            for cell in cells:
                if len(cell) > 1:
                    yield from ((int(cell[i]), int(cell[j])) for i, j in close_pairs([sets[k] for k in cell], seed + 1))
            return
    common = _intersections(values, owner, m)
    for begin in range(0, m, 256):
        part = common[begin:begin + 256]
        union = sizes[begin:begin + 256, None] + sizes[None, :] - part
        rows, cols = np.nonzero(100 * part >= PERCENT * union)
        later = cols > rows + begin
        yield from zip((rows[later] + begin).tolist(), cols[later].tolist())


def _join_region(table: pa.Table) -> pa.Table:
    """Links that connect whatever the sets of one region (or pair of blocks) connect."""
    sets, prints = [], table["print"].to_numpy()
    for chunk in table["text"].chunks:
        for block in blocks(chunk):
            sets += shingle_sets(block)
    root = list(range(len(sets)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    links = []
    for i, j in close_pairs(sets):
        if top(i) != top(j):
            root[top(i)] = top(j)
            links.append((i, j))
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": prints[at[:, 0]], "b": prints[at[:, 1]]})


def _links(docs: DataFrame, sets: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each region's texts; big regions as all pairs of their blocks."""
    size = regions.groupBy("component").count()
    members = (regions.join(size, "component").withColumnRenamed("node", "print")
               .withColumn("blocks", F.ceil(F.col("count") / BLOCK_SETS).cast("int"))
               .join(sets, "print"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    texts = (docs.select("doc_id", "text").join(members.select("doc_id", "print", "component", "blocks"), "doc_id")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    grouped = texts.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                           "print", "text")
    return grouped.groupBy("component", "i", "j").applyInArrow(_join_region, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two texts are linked if their sets of five-word shingles (A-Z lower-cased, words
    between ASCII white space) have a Jaccard similarity of at least 0.75. A component
    holds all texts that links connect and is named by its smallest ``doc_id``. Texts of
    fewer than five words are one shingle; null and empty texts have none and are alone.
    Repeated rows fall into one component. Rows without a ``doc_id`` get no component; number
    them first if they matter. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(_described, "doc_id long, n_shingles long, print long"), "shingle_sets")
    texts = described.where(F.col("n_shingles").isNotNull())
    widespread = (described.where(F.col("n_shingles").isNull()).groupBy("print").count()
                  .orderBy(F.desc("count"), "print").limit(SPREAD_SHINGLES).select("print").toArrow())
    widespread = np.sort(widespread["print"].to_numpy().view(np.uint64))
    shared = stored(_shared_leads(docs, widespread), "region_keys")
    first = texts.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    linked = components(_links(docs, first, stored(_regions(shared), "regions")))
    named = (first.join(linked.withColumnRenamed("node", "print"), "print", "left")
             .withColumn("component", F.coalesce("component", "print")))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (texts.join(named.join(names, "component").select("print", "component_id"), "print", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
