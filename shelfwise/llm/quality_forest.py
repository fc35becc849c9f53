"""Quality rules judged together: an isolation forest over rule statistics.

Fixed rules reject texts that are too short or mostly repeat themselves. What they let
pass is judged by an isolation forest over the statistics behind such rules: random splits
isolate unusual documents after few steps, so a short mean path marks an anomaly. The trees
see only good documents but split the whole range that any labelled document spans, so a
value that no good document has is cut off at once. The cut between normal and anomalous
is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import sampled
from shelfwise.llm.text_stats import MEASURES

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CUT_BINS = 2000

#: The shares that rules look at, taken on a logarithmic scale above about three percent.
RULES = ["symbols_per_word", "upper_share", "repeat_word_share", "next_word_same"]
_AT = [MEASURES.index(name) for name in RULES]
_STRETCH = 30


@dataclass(frozen=True)
class IsolationForest:
    """Trees as flat tables: node k's children are 2k + 1 and 2k + 2."""

    measure: np.ndarray  # tree x node; -1 at leaves
    split: np.ndarray
    path: np.ndarray  # expected path length of rows that end in the node
    typical: float  # mean path of an ordinary row
    cut: float = 1.0

    def anomaly(self, rules: np.ndarray) -> np.ndarray:
        """0 to 1: the shorter the mean path, the nearer to 1."""
        rows = np.arange(len(rules))
        total = np.zeros(len(rules))
        for measure, split, path in zip(self.measure, self.split, self.path):
            node = np.zeros(len(rules), np.int64)
            while True:
                by = measure[node]
                inner = by >= 0
                if not inner.any():
                    break
                below = rules[rows, np.maximum(by, 0)] < split[node]
                node = np.where(inner, 2 * node + 2 - below, node)
            total += path[node]
        return 2.0 ** (-total / len(self.measure) / self.typical)


def _expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` random keys."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(sample: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200,
                rows: int = 256, seed: int = 11) -> IsolationForest:
    """Trees over random subsets of ``rows`` sample rows, split at random in low..high."""
    random = np.random.default_rng(seed)
    rows = min(rows, len(sample))
    depth = max(int(np.ceil(np.log2(max(rows, 2)))), 1)
    nodes = 2 ** (depth + 1) - 1
    measure = np.full((trees, nodes), -1)
    split, path = np.zeros((trees, nodes)), np.zeros((trees, nodes))

    def grow(tree: int, node: int, part: np.ndarray, box: np.ndarray, level: int) -> None:
        wide = np.flatnonzero(box[1] > box[0])
        if level == depth or len(part) < 2 or not len(wide):
            path[tree, node] = level + _expected_path(len(part))
            return
        by = random.choice(wide)
        at = random.uniform(*box[:, by])
        measure[tree, node], split[tree, node] = by, at
        below = part[:, by] < at
        for child, side, inside in ((1, 1, below), (2, 0, ~below)):
            part_box = box.copy()
            part_box[side, by] = at
            grow(tree, 2 * node + child, part[inside], part_box, level + 1)

    for tree in range(trees):
        picked = sample[random.choice(len(sample), rows, replace=False)]
        grow(tree, 0, picked, np.array([low, high], float), 0)
    return IsolationForest(measure, split, path, max(_expected_path(rows), 1.0))


def _rules(column: pa.Array) -> np.ndarray:
    shapes = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
    return np.log1p(_STRETCH * shapes[:, _AT])


def anomaly_score(forest: IsolationForest) -> Callable[[Column], Column]:
    return F.arrow_udf(lambda shape: pa.array(forest.anomaly(_rules(shape))), "double")


def base_failed() -> Column:
    """The fixed rules: too few words, or more than half of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def fit_forest(stats: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
               lost_good: float = 0.002, seed: int = 11) -> IsolationForest:
    """Grow the forest on good documents and calibrate its cut on labelled ones.

    ``stats`` comes from ``text_statistics``. The trees see at most about ``sample_rows``
    labelled good documents that pass the fixed rules, picked by a hash of the id. The
    cut uses every labelled document that passes: among cuts that lose at most the share
    ``lost_good`` of the good ones, the one that catches most bad ones, and of equal ones
    the most lenient. Without labelled good documents nothing is called anomalous.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    training = stats.where(~base_failed()).join(known, "doc_id").select("doc_id", "shape", "quality")
    good = training.where("quality = 1")
    picked = good.where(sampled(sample_rows, good.count(), "doc_id", F.lit(seed)))
    sample = picked.orderBy("doc_id").select("shape").toArrow()
    if not sample.num_rows:
        forest = grow_forest(np.zeros((1, len(RULES))), np.zeros(len(RULES)), np.zeros(len(RULES)), trees=1)
        return replace(forest, cut=np.inf)
    span = training.agg(*[f(F.col("shape")[k]) for f in (F.min, F.max) for k in _AT]).first()
    low, high = np.log1p(_STRETCH * np.array(span, float)).reshape(2, -1)
    forest = grow_forest(np.concatenate([_rules(c) for c in sample["shape"].chunks]), low, high, seed=seed)
    scores = training.withColumn("score", anomaly_score(forest)("shape"))
    counts = scores.groupBy(F.floor(F.col("score") * CUT_BINS).alias("bin")).agg(
        F.sum("quality").alias("good"), F.count("*").alias("total")).collect()
    by_bin = np.zeros((CUT_BINS + 1, 2))
    for row in counts:
        by_bin[row.bin] = row.good, row.total - row.good
    # Row k: good and bad documents in bin k or above, which the cut k / CUT_BINS rejects.
    above = np.concatenate([np.cumsum(by_bin[::-1], axis=0)[::-1], [[0, 0]]])
    allowed = np.flatnonzero(above[:, 0] <= lost_good * above[0, 0])
    best = allowed[above[allowed, 1] == above[allowed, 1].max()].max()
    return IsolationForest(**{**vars(forest), "cut": best / CUT_BINS})


def judge(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` and ``kept`` to text statistics."""
    return (stats.withColumn("base_failed", base_failed())
            .withColumn("anomaly", anomaly_score(forest)("shape"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < forest.cut)))
