"""Mixes sources to target sizes by choosing whole documents, length by length.

Each source has a target in words. Documents are counted by their exact length, and a
source's plan says how many of each length the mix takes: every document as often as the
target holds the whole source, then an even share of each length, then the longest that
still fit, and for the last words an exact choice by dynamic programming over the lengths
left. Which documents of a length are taken depends on a seeded hash alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.operators.ordering import number_rows

EXACT_WORDS = 4096  # the last words of a budget, which are fitted exactly


def source_targets(lengths: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from document counts by length.

    Sources in code-point order, the missing one last, take the ``weights`` in turn and share
    the words of all sources by them. No target exceeds ``most`` times its source; what it
    would is shared among the others. The windows run over one row per source.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    sources = (lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
               .withColumn("cap", most * F.col("source_size")).withColumn("fill", F.col("cap") / F.col("weight")))
    # Sources that are full first come first; the rest share what those leave.
    line = Window.orderBy("fill", F.asc_nulls_last("source"))
    earlier, later = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing)
    free = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    levels = sources.withColumn("free", free).withColumn("sharing", F.sum("weight").over(later))
    level = F.col("free") / F.col("sharing")
    chosen = F.max_by(F.struct("free", "sharing"), F.when(level <= F.col("fill"), level)).over(Window.partitionBy())
    return levels.withColumn("chosen", chosen).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * F.col("chosen.free") / F.col("chosen.sharing")).alias("target"))


def _exact_choice(left: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length bring the sum nearest to ``budget``.

    Bit k of ``sums`` says whether k words can be reached. Several documents of one length
    enter as blocks of 1, 2, 4, ... of them.
    """
    sums, steps = 1, []
    mask = (1 << (2 * budget + 1)) - 1
    for size in sorted(left):
        block, most = 1, min(left[size], 2 * budget // size)
        while most > 0 and not sums >> budget & 1:
            block = min(block, most)
            steps.append((size, block, sums))
            sums |= sums << (size * block) & mask
            most, block = most - block, block * 2
    at = next(total for gap in range(budget + 1) for total in (budget - gap, budget + gap) if sums >> total & 1)
    taken: dict[int, int] = {}
    for size, block, before in reversed(steps):
        if not before >> at & 1:
            at -= size * block
            taken[size] = taken.get(size, 0) + block
    return taken


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents to take of each length, so that their words come nearest to ``budget``.

    ``counts`` gives the documents of each length above 0 and holds at least ``budget`` words.
    """
    total = sum(size * n for size, n in counts.items())
    taken = {size: n * budget // max(total, 1) for size, n in counts.items()}
    rest = budget - sum(size * n for size, n in taken.items())
    left = {size: n - taken[size] for size, n in counts.items() if n > taken[size]}
    for size in sorted(left, reverse=True):
        if rest <= EXACT_WORDS:
            break
        more = min(left[size], rest // size, -((EXACT_WORDS - rest) // size))
        taken[size] += more
        left[size] -= more
        rest -= more * size
    left = {size: n for size, n in left.items() if n}
    if rest <= EXACT_WORDS:
        last = _exact_choice(left, rest)
    else:  # every document left is longer than the rest
        last = {size: 1 for size in [min(left)] if size < 2 * rest} if left else {}
    for size, n in last.items():
        taken[size] += n
    return taken


def _plan(table: pa.Table) -> pa.Table:
    """Of one source: how often all documents are taken, and how many of each length once more."""
    size, target = table["source_size"][0].as_py(), table["target"][0].as_py()
    repeats = int(target // size) if size else 0
    counts = dict(zip(table["size"].to_pylist(), table["n"].to_pylist()))
    counts.pop(0, None)
    extra = fit_budget(counts, round(target - repeats * size))
    return table.select(["source", "size", "source_size", "target"]).append_column(
        "repeats", pa.array([repeats] * len(table), pa.int64())).append_column(
        "extra", pa.array([extra.get(k, 0) for k in table["size"].to_pylist()], pa.int64()))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes, for every row of ``docs``.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns ``doc_id``,
    ``source``, ``size`` (words between ASCII white space, 0 for null texts), ``source_size``,
    ``target`` (of its source) and ``taken``: ``size`` times 0 to ``most``. Equal seeds choose
    equal documents; repeated rows count one by one. A missing source is a source too.

    One task plans a whole source, from one row per length. Places within a length come from
    a range sort, so no task holds a whole length.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", words.alias("size"))
                  .withColumn("mark", F.xxhash64(F.lit(seed), "doc_id")), "mix_rows")
    lengths = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "length_counts")
    targets = source_targets(lengths, weights, most)
    sized = lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    plan = stored(sized.groupBy("source").applyInArrow(
        _plan, "source string, size long, source_size long, target double, repeats long, extra long"), "mix_plan")
    placed = number_rows(rows, ["mark", "doc_id"], ["source", "size"], "place", "long")
    of_row = placed["source"].eqNullSafe(plan["source"]) & (placed["size"] == plan["size"])
    times = F.col("repeats") + (F.col("place") <= F.col("extra")).cast("long")
    return placed.join(plan, of_row).select(
        "doc_id", placed["source"], placed["size"], "source_size", "target", (placed["size"] * times).alias("taken"))
