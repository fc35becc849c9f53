"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them and itself.

    With ``larger`` only neighbours above the node move; else only it and those below.
    Smallest neighbours are found by a partial aggregate and joined back, so the edges of
    a node with very many neighbours never have to meet in one task.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do not
    matter. Large and small stars alternate until nothing changes, which takes a number
    of steps logarithmic in the longest path. Every step is a stored table.
    """
    clean = lambda e: e.where("a != b").distinct()
    now, before = stored(clean(edges.select("a", "b")), "edges"), None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        now = stored(clean(_toward_smallest(clean(_toward_smallest(now, True)), False)), "edges")
