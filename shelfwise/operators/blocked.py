"""Blocked many-to-many top-k: every query against every item, keeping only k per query.

Exact nearest-neighbour search and condition search have no equality key to join on:
every query must look at every item. Rather than a nested-loop join that would emit
all matching pairs, queries and items are hashed into blocks and each (query block,
item block) cell is scored in one pandas call with NumPy, which returns only its k
best items per query. A final window keeps the k best of those per query.

Sizes: queries are copied once per item block and items once per query block, so
the shuffle is ``nq * IB + ni * QB`` rows, while each cell holds at most one query
block and one item block in memory. Blocks are assigned by hashing unique keys, so a
hot publisher or session cannot overload a cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QB, _IB = "_qblock", "_iblock"

Kernel = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


_PANDAS_DTYPES = {T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "float64",
                  T.FloatType: "float32", T.BooleanType: "bool"}


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row pandas frame whose column dtypes match ``schema``."""
    return pd.DataFrame({f.name: pd.Series(dtype=_PANDAS_DTYPES.get(type(f.dataType), object))
                         for f in schema.fields})


def block_count(rows: int, rows_per_block: int) -> int:
    return max(1, math.ceil(rows / max(1, rows_per_block)))


def _tasks(spark: SparkSession) -> int:
    """Tasks that keep the cluster busy, also when some of its executors are still starting."""
    return max(16, spark.sparkContext.defaultParallelism)


def _merge_best(parts: list[pd.DataFrame], key: str, order: Sequence[tuple[str, bool]], k: int) -> pd.DataFrame:
    both = pd.concat(parts, ignore_index=True)
    if both.empty:
        return both
    cols = [key] + [c for c, _ in order]
    asc = [True] + [a for _, a in order]
    return both.sort_values(cols, ascending=asc, kind="mergesort").groupby(key, sort=False).head(k)


def scanned_candidates(queries: pd.DataFrame, items: DataFrame, query_key: str, kernel: Kernel,
                       schema: T.StructType, order: Sequence[tuple[str, bool]], k: int,
                       chunk_rows: int = 100_000, n_items: int = 0) -> DataFrame:
    """Score broadcast queries against items where they lie: no shuffle of the items.

    ``queries`` is the already collected, size-checked query set. Each task feeds its
    items to the kernel in chunks of ``chunk_rows`` and keeps a running top-k per query,
    so a task emits at most k rows per query. Many small partitions are read by few tasks, as
    each task would add its own k rows per query. If there are many items (``n_items``), up to
    four tasks a core read them, so that no core waits long for the last task.
    """
    spark = items.sparkSession
    bq = spark.sparkContext.broadcast(queries)
    out_cols = [f.name for f in schema.fields]
    cores = spark.sparkContext.defaultParallelism
    if items.rdd.getNumPartitions() < cores:
        # Few input splits (small or few files): spread the items over the cores, since
        # scoring costs far more than moving them once.
        items = items.repartition(cores)
    else:
        items = items.coalesce(max(_tasks(spark), min(4 * cores, n_items // 100_000)))

    def scan(batches):
        q = bq.value
        best = empty_frame(schema)
        pending: list[pd.DataFrame] = []
        size = 0

        def flush(best):
            chunk = pd.concat(pending, ignore_index=True)
            found = kernel(q, chunk)
            return _merge_best([best, found[out_cols]], query_key, order, k) if len(found) else best

        for pdf in batches:
            pending.append(pdf)
            size += len(pdf)
            if size >= chunk_rows:
                best = flush(best)
                pending, size = [], 0
        if pending:
            best = flush(best)
        if len(best):
            yield best[out_cols]

    return items.mapInPandas(scan, schema)


def blocked_candidates(queries: DataFrame, items: DataFrame, query_key: str, item_key: str,
                       kernel: Kernel, schema: T.StructType,
                       query_block_rows: int = 4096, item_block_rows: int = 100_000,
                       n_queries: int | None = None, n_items: int | None = None,
                       order: Sequence[tuple[str, bool]] | None = None, k: int | None = None,
                       broadcast_rows: int = 0, chunk_rows: int = 100_000) -> DataFrame:
    """Run ``kernel(query_rows, item_rows)`` on every (query block, item block) cell.

    The kernel returns at most k candidate rows per query of its cell, in ``schema``.
    Block counts come from row counts; callers may pass upper bounds (for example the
    stored table's row count, which Parquet answers from file metadata) to avoid an
    extra pass. The cells themselves run as one cogrouped pandas job.

    When ``broadcast_rows`` is set and the (distinct) queries are no more than that, the
    queries are broadcast instead and the items are scanned in place
    (``scanned_candidates``, ``chunk_rows`` at a time); ``order`` and ``k`` then describe the ranking. The check
    collects at most ``broadcast_rows + 1`` rows, so the driver never holds more.
    """
    if broadcast_rows and order is not None and k is not None:
        head = queries.limit(broadcast_rows + 1).toPandas()
        if len(head) <= broadcast_rows:
            return scanned_candidates(head, items, query_key, kernel, schema, order, k, chunk_rows, n_items or 0)
    n_q = queries.count() if n_queries is None else n_queries
    n_i = items.count() if n_items is None else n_items
    qb, ib = block_count(n_q, query_block_rows), block_count(n_i, item_block_rows)
    # Small inputs still run in parallel: their queries are dealt over more blocks. More item
    # blocks would do as well, but each of them adds k candidates per query.
    qb = max(qb, min(block_count(2 * _tasks(queries.sparkSession), ib), block_count(n_q, 1000)))
    q = (queries.withColumn(_QB, F.pmod(F.xxhash64(query_key), F.lit(qb)).cast("int"))
         .withColumn(_IB, F.explode(F.sequence(F.lit(0), F.lit(ib - 1)))))
    i = (items.withColumn(_IB, F.pmod(F.xxhash64(item_key), F.lit(ib)).cast("int"))
         .withColumn(_QB, F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return empty_frame(schema)
        out = kernel(left.drop(columns=[_QB, _IB]), right.drop(columns=[_QB, _IB]))
        return out if len(out) else empty_frame(schema)

    # An explicit partition count keeps adaptive execution from merging the (CPU-heavy)
    # cells of small inputs into one task. With many more partitions than cells, hardly any cells
    # share one; a task with two cells would take twice as long as the others.
    parts = min(32 * qb * ib, 2000)
    q = q.repartition(parts, _QB, _IB)
    i = i.repartition(parts, _QB, _IB)
    return (q.groupBy(_QB, _IB).cogroup(i.groupBy(_QB, _IB))
            .applyInPandas(run, schema=schema))


def keep_top_k(cands: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
               name: str = "position") -> DataFrame:
    """Keep the first k rows of each group in ``order``, numbered 1..k.

    Each group holds at most k rows per item block, so the window stays small; Spark
    plans it with a per-partition group limit before the shuffle.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (cands.withColumn(name, F.row_number().over(w).cast("int"))
            .where(F.col(name) <= k))
