"""Dense row positions without a global single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned and sorted by the order keys instead, each sorted partition
is counted, and a row's position is the count of rows in earlier partitions (or earlier
pieces of its group) plus its index inside its own partition. Only one small row per
partition (and group) is aggregated and joined back.

The sorted, tagged rows are computed once and checkpointed to the shared folder before
they are used twice, so that both uses see the same partitions even if an executor is lost
or adaptive execution re-plans the reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from shelfwise.session import materialize

_PID, _MID, _LOCAL, _N, _FIRST, _START = "_pid", "_mid", "_local", "_n", "_first", "_start"


def number_rows(df: DataFrame, order_by: Sequence[Column | str],
                partition_by: Sequence[str] = (), name: str = "position",
                dtype: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order, restarting for each ``partition_by`` group.

    ``order_by`` must make a total order (end it with a unique key), so that positions
    are deterministic. Use ``dtype="long"`` where a group may exceed two billion rows.
    """
    keys = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = materialize(
        df.orderBy(*keys)
        .withColumn(_PID, F.spark_partition_id().cast("long"))
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_LOCAL, F.col(_MID) - F.shiftleft(F.col(_PID), 33))
        .drop(_MID)
    )
    group = list(partition_by)
    chunks = tagged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias(_N), F.min(_LOCAL).alias(_FIRST))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(_START, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    renamed = {c: f"_g{i}" for i, c in enumerate(group)}
    chunks = chunks.select(F.col(_PID).alias("_cpid"), *[F.col(c).alias(renamed[c]) for c in group],
                           _FIRST, _START)
    # Stored, so that Spark knows how small this table is and need not shuffle all rows to join it.
    chunks = materialize(chunks)
    cond = [F.col(_PID) == F.col("_cpid")] + [F.col(c).eqNullSafe(F.col(renamed[c])) for c in group]
    joined = tagged.join(chunks, cond, "inner")
    pos = F.col(_START) + (F.col(_LOCAL) - F.col(_FIRST)) + F.lit(1)
    return joined.select(*[F.col(c) for c in df.columns], pos.cast(dtype).alias(name))
