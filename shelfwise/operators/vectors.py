"""Vector collection upkeep and exact cosine top-k search over it.

The collection is a table ``(id, listing_id, document, embedding, meta, indexed_at)``
stored as Parquet; upserts write a new version instead of changing files in place.
Search is exact: every query vector is scored against every record with NumPy inside
the blocked top-k engine, which keeps only k records per query per block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.blocked import blocked_candidates, empty_frame, keep_top_k
from shelfwise.operators.cell_index import CellIndex
from shelfwise.session import materialize

META_FIELDS = ["title", "author", "publisher", "pub_date", "sale_price", "list_price",
               "discount_int", "rank", "link"]


def usable_vector(c: Column | str, dim: int) -> Column:
    """True for a non-null vector of ``dim`` non-null values with a non-zero norm."""
    v = F.col(c) if isinstance(c, str) else c
    sq = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x)
    return (v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull()) & (sq > 0))


def finite_vector(c: Column | str, dim: int) -> Column:
    """True for ``dim`` values, none null, NaN or infinite and not all zero."""
    v = F.col(c) if isinstance(c, str) else c
    square = F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # A sum of squares is NaN or infinite if a value is; NaN counts as the largest number.
    return F.coalesce((F.size(v) == dim) & (square > 0) & (square < F.lit(float("inf"))), F.lit(False))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per listing id: repeated vector rows are copies of each other."""
    return vectors.dropDuplicates(["listing_id"])


def attach_vectors(catalog: DataFrame, vectors: DataFrame, strict: bool = False) -> DataFrame:
    """Pair catalogue rows with their stored vector by listing id.

    Non-strict: rows without a vector are left out and vectors naming no row are
    ignored. Strict: the job fails if any catalogue row lacks a vector (checked by a
    bounded ``limit(1)`` action before the pairing is returned).
    """
    vecs = distinct_vectors(vectors).select("listing_id", "embedding")
    if strict:
        missing = catalog.select("listing_id").join(vecs, "listing_id", "left_anti").limit(1).count()
        if missing:
            raise ValueError("some catalogue rows have no stored vector")
    return catalog.join(vecs, "listing_id", "inner").withColumn(
        "dim", F.when(F.col("embedding").isNotNull(), F.size("embedding")))


def index_records(catalog: DataFrame, vectors: DataFrame, dim: int = 64) -> DataFrame:
    """Collection records of catalogue rows with a usable vector of ``dim`` values.

    id is ``book_<listing_id>``, the document is the title, and the metadata fields are
    filled ('' or 0 when unknown).
    """
    paired = attach_vectors(catalog, vectors).where(
        F.col("embedding").isNotNull() & (F.size("embedding") == dim)
        & F.forall("embedding", lambda x: x.isNotNull()))
    meta = F.struct(
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("author", F.lit("")).alias("author"),
        F.coalesce("publisher", F.lit("")).alias("publisher"),
        F.coalesce("pub_date", F.lit("")).alias("pub_date"),
        F.coalesce("sale_price", F.lit(0).cast("long")).alias("sale_price"),
        F.coalesce("list_price", F.lit(0).cast("long")).alias("list_price"),
        F.coalesce("discount_int", F.lit(0)).alias("discount_int"),
        F.coalesce("rank", F.lit(0)).alias("rank"),
        F.coalesce("link", F.lit("")).alias("link"),
    )
    return paired.select(
        F.concat(F.lit("book_"), F.col("listing_id").cast("string")).alias("id"),
        "listing_id",
        F.coalesce("title", F.lit("")).alias("document"),
        "embedding",
        meta.alias("meta"),
    )


def upsert_index(old: DataFrame, new: DataFrame, now: Column | None = None) -> DataFrame:
    """Insert or replace records by id; ids the new batch does not name stay as they were.

    New records get ``indexed_at = now`` (the run's time by default). An anti-join and a
    union, both shuffling on the unique id, so no key is hot.
    """
    stamp = now if now is not None else F.current_timestamp()
    fresh = new.dropDuplicates(["id"]).select(
        "id", "listing_id", "document", "embedding", "meta", stamp.alias("indexed_at"))
    kept = old.join(fresh.select("id"), "id", "left_anti").select(
        "id", "listing_id", "document", "embedding", "meta", "indexed_at")
    return kept.unionByName(fresh)


def compare_collections(old: DataFrame, new: DataFrame, listings: DataFrame, now: Column | None = None) -> DataFrame:
    """What it takes to make the collection ``old`` follow the catalogue, one row per record.

    ``new`` holds the records of ``index_records``. ``action`` is ``add``, ``update`` (the
    document, the vector or a metadata field differs), ``remove`` (the record's listing is
    gone) or ``keep``, also where a listing merely lacks a usable vector now. The other
    columns are the record to store: the new one with ``now`` as its time, or the old one.
    """
    content = ["listing_id", "document", "embedding", "meta"]
    stamp = now if now is not None else F.current_timestamp()
    before = old.select("id", F.struct(*content, "indexed_at").alias("old"))
    after = new.select("id", F.struct(*content, stamp.alias("indexed_at")).alias("new"))
    listed = listings.select(F.concat(F.lit("book_"), "listing_id").alias("id"), F.lit(True).alias("listed")).distinct()
    same = [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in content[1:]]
    action = (F.when(F.col("old").isNull(), "add")
              .when(F.col("new").isNotNull(), F.when(same[0] & same[1] & same[2], "keep").otherwise("update"))
              .when(F.col("listed").isNull(), "remove").otherwise("keep"))
    both = before.join(after, "id", "full").join(listed, "id", "left").withColumn("action", action)
    record = F.when(F.col("action").isin("add", "update"), F.col("new")).otherwise(F.col("old"))
    # An update keeps the new record's listing id, and so does an unchanged record.
    return both.withColumn("record", record).select(
        "id", F.coalesce("new.listing_id", "old.listing_id").alias("listing_id"),
        *(f"record.{name}" for name in [*content[1:], "indexed_at"]), "action")


def read_collection(changes: DataFrame) -> DataFrame:
    """The records of a collection that was stored with the actions that led to it."""
    return changes.where(F.col("action") != "remove").drop("action")


def index_status(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Record count, damaged documents (holding U+FFFD), catalogue count and the action.

    'rebuild' when any document is damaged, 'keep' when the collection is non-empty and
    at least as large as the catalogue, else 'load'.
    """
    idx = index.agg(F.count(F.lit(1)).alias("n_records"),
                    F.count_if(F.contains("document", F.lit("\ufffd"))).alias("n_damaged"))
    n_catalog = catalog.agg(F.count(F.lit(1))).scalar()
    action = (F.when(F.col("n_damaged") > 0, "rebuild")
              .when((F.col("n_records") >= F.col("n_catalog")) & (F.col("n_records") > 0), "keep")
              .otherwise("load"))
    return (idx.select("n_records", "n_damaged", n_catalog.alias("n_catalog"))
            .select("n_records", "n_damaged", "n_catalog", action.alias("action")))


_HIT = (T.StructType().add("qkey", "binary").add("row", "long").add("listing_id", "long")
        .add("similarity", "double"))


def exact_cosine(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """dot(q, r) / (|q| |r|) with every sum taken left to right in double.

    A fixed summation order makes the score a function of the two vectors alone, so
    identical records always tie exactly (matrix products may round differently from
    one column to the next).
    """
    dot = np.cumsum(q * r, axis=-1)[..., -1]
    qn = np.sqrt(np.cumsum(q * q, axis=-1)[..., -1])
    rn = np.sqrt(np.cumsum(r * r, axis=-1)[..., -1])
    return dot / (qn * rn)


def _units(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors with a finite length as rows, scaled to length 1 in single precision, and their places."""
    rows = np.stack(vectors.to_numpy())
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64))
    at = np.flatnonzero(np.isfinite(length))
    rows, length = (rows, length) if len(at) == len(rows) else (rows[at], length[at])
    units = np.divide(rows, length[:, None], out=np.empty(rows.shape, np.float32), casting="same_kind")
    return rows, units, at


def vector_key(c: str) -> Column:
    """128 bits that name a vector: two hashes of its values with different seeds."""
    parts = [F.lpad(F.hex(F.xxhash64(F.lit(seed), c)), 16, "0") for seed in (1, 2)]
    return F.unhex(F.concat(*parts))


def cosine_kernel(k: int, queries: int = 1024, records: int = 512, margin: float = 1e-5):
    """Score one cell: exact cosine similarity in double, k best per query, ties by listing id.

    A matrix product in single precision finds the candidates, tile by tile; a tile fits a core's
    cache. The k-th best of the maxima of some groups of records is a lower bound of the k-th best
    record, so nothing is sorted. Only queries whose best record of a tile reaches their bound within
    ``margin`` look at that tile again; what they find is scored exactly and ranked.
    """

    def run(q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        if q.empty or it.empty:
            return empty_frame(_HIT)
        asked, wanted, q_at = _units(q["embedding"])
        held, units, at = _units(it["embedding"])
        listing, row = it["listing_id"].to_numpy()[at], it["row"].to_numpy()[at]
        whose, which, how_close = [], [], []
        keep = min(k, len(units))
        tile = np.empty(queries * records, np.float32)  # used again and again, as fresh memory costs more than the product
        for s in range(0, len(wanted) if keep else 0, queries):
            part = wanted[s:s + queries]
            best = np.full((len(part), keep), -2, np.float32)  # the best group maxima so far
            bound = best.min(axis=1)
            found = []
            for begin in range(0, len(units), records):
                some = units[begin:begin + records]
                near = tile[:len(part) * len(some)].reshape(len(part), len(some))
                np.matmul(part, some.T, out=near)
                rows = np.flatnonzero(near.max(axis=1) >= bound - margin)
                if not len(rows):
                    continue
                near = near[rows]
                n = min(near.shape[1], max(64, 4 * keep))
                deep = near.shape[1] // n
                groups = near[:, :deep * n].reshape(len(rows), deep, n).max(axis=1)
                best[rows] = np.partition(np.concatenate([best[rows], groups], axis=1), -keep, axis=1)[:, -keep:]
                bound[rows] = best[rows].min(axis=1)
                one, two = np.divmod(np.flatnonzero(near >= bound[rows, None] - margin), near.shape[1])
                found.append((rows[one], two + begin, near[one, two]))
            one, two, near = (np.concatenate(x) for x in zip(*found))
            late = near >= bound[one] - margin
            one, two = one[late], two[late]
            exact = np.concatenate([exact_cosine(asked[s + one[c:c + 100_000]].astype(np.float64),
                                                 held[two[c:c + 100_000]].astype(np.float64))
                                    for c in range(0, len(one), 100_000)])
            order = np.lexsort((listing[two], -exact, one))
            place = np.arange(len(order)) - np.searchsorted(one[order], one[order])
            order = order[place < keep]
            whose.append(s + one[order])
            which.append(two[order])
            how_close.append(exact[order])
        whose, which, how_close = (np.concatenate([np.empty(0, kind), *x]) for x, kind in (
            (whose, np.int64), (which, np.int64), (how_close, np.float64)))
        return pd.DataFrame({"qkey": q["qkey"].to_numpy()[q_at[whose]], "row": row[which],
                             "listing_id": listing[which], "similarity": how_close})

    return run


def cosine_top_k(queries: DataFrame, index: DataFrame, k: int = 5, dim: int = 64,
                 query_key: str = "request_id",
                 query_block_rows: int = 100_000, item_block_rows: int = 200_000,
                 broadcast_rows: int = 32_768) -> DataFrame:
    """For every usable query vector, the k most cosine-similar usable records, with meta.

    Identical vectors are scored once, among queries and records alike. The k nearest
    different vectors hold the k nearest records, of each vector those with the smallest
    listing ids. Ties go to the smaller listing id. Only vectors are compared and copied between blocks; the other fields are
    joined to the hits. A block of 200,000 records of 64 values takes about 200 MB and keeps the
    number of copies low; blocks of queries are half as large, so that tasks stay short. Up to ``broadcast_rows`` distinct query vectors (checked
    by a bounded collect) are broadcast and the collection is scanned where it lies; more
    queries use the block join.
    """
    usable_q = queries.where(usable_vector("embedding", dim)).select(query_key, "embedding")
    keyed = usable_q.withColumn("qkey", vector_key("embedding"))
    distinct_q = keyed.select("qkey", "embedding").dropDuplicates(["qkey"])
    equal = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("listing_id", "row")
    records = materialize(index.where(usable_vector("embedding", dim))
                          .withColumn("row", F.monotonically_increasing_id())
                          .withColumns({"_n": F.row_number().over(equal), "first_row": F.first("row").over(equal)})
                          .where(F.col("_n") <= k)
                          .select("row", "first_row", "listing_id", "id", "embedding",
                                  *[F.col("meta")[f].alias(f) for f in META_FIELDS]))
    distinct_r = records.where(F.col("row") == F.col("first_row")).select("row", "listing_id", "embedding")
    cands = blocked_candidates(distinct_q, distinct_r, "qkey", "row",
                               cosine_kernel(k), _HIT, query_block_rows, item_block_rows,
                               n_queries=queries.count(), n_items=distinct_r.count(),
                               order=[("similarity", False), ("listing_id", True)], k=k,
                               broadcast_rows=broadcast_rows)
    best_first = [F.desc("similarity"), F.asc("listing_id")]
    nearest = keep_top_k(cands, "qkey", best_first, k).select("qkey", F.col("row").alias("first_row"), "similarity")
    top = keep_top_k(nearest.join(records.select("first_row", "row", "listing_id"), "first_row"), "qkey", best_first, k)
    hits = top.drop("first_row", "listing_id").join(records.drop("first_row", "embedding"), "row")
    return keyed.select(query_key, "qkey").join(hits, "qkey").select(
        query_key, "position", "id", "listing_id", "similarity", *META_FIELDS)


def similarity_floor(hits: DataFrame, floor: float = 0.20) -> DataFrame:
    """Drop hits below ``floor`` after the top-k cut; positions keep their gaps."""
    return hits.where(F.col("similarity") >= F.lit(floor))


def indexed_vectors(collection: DataFrame, dim: int = 64) -> DataFrame:
    """``id`` and ``embedding`` of the records that a nearest-neighbour search can find."""
    return collection.where(finite_vector("embedding", dim)).select("id", "embedding")


def search_index(index: CellIndex, queries: DataFrame, collection: DataFrame, k: int = 5, dim: int = 64,
                 query_key: str = "request_id") -> DataFrame:
    """About the ``k`` nearest records of every query with a usable vector, with their stored fields.

    The fields of ``collection`` are joined to the hits alone. At least 90% of the true
    nearest records are among them; similarities are exact.
    """
    asked = queries.where(finite_vector("embedding", dim)).select(F.col(query_key).cast("string").alias("key"), "embedding")
    kind = queries.schema[query_key].dataType
    return (index.search(asked, k).join(collection.select("id", "listing_id", "meta"), "id")
            .select(F.col("key").cast(kind).alias(query_key), "position", "id", "listing_id", "similarity", "meta"))
