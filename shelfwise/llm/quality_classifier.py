"""Quality scores from random Fourier features, ridge regression and isotonic calibration.

A random Fourier map turns the shape measures of a text into cosines whose inner products
approximate a Gaussian kernel, so a linear fit on them is a kernel machine. Every
partition adds up its share of the normal equations, Spark sums the shares, and only the
summed matrix (its size depends on the number of features, not of rows) reaches the
driver. The ridge scores are then calibrated to probabilities by isotonic regression on
score bins, which Spark counts too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.text_stats import MEASURES, shapes_of

SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few hundred kilobytes at most."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    bin_scores: np.ndarray

    def features(self, shapes: np.ndarray) -> np.ndarray:
        angles = np.clip((shapes - self.centre) / self.scale, -8, 8) @ self.directions + self.phases
        waves = np.cos(angles) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(shapes))])

    def bins(self, shapes: np.ndarray) -> np.ndarray:
        """Ridge scores, meant to lie near 0 to 1, as bins that reach half beyond each side."""
        ridge = self.features(shapes) @ self.weights
        return np.clip((ridge + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int64)

    def score(self, shapes: np.ndarray) -> np.ndarray:
        return self.bin_scores[self.bins(shapes)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))


def _solve(training: DataFrame, model: QualityModel, ridge: float) -> np.ndarray:
    """Ridge weights from normal equations that the partitions sum."""
    width = len(model.phases) + 1
    rows, cols = np.triu_indices(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, moment = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            gram += x.T @ x
            moment += x.T @ batch.column(1).to_numpy()
        values = np.concatenate([gram[rows, cols], moment])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)],
                                         names=["at", "value"])

    summed = (training.select("shape", F.col("quality").cast("double")).mapInArrow(sums, "at long, value double")
              .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at"))
    if summed.empty:
        return np.zeros(width)
    values = summed["value"].to_numpy()
    gram = np.zeros((width, width))
    gram[rows, cols] = gram[cols, rows] = values[:len(rows)]
    # The penalty grows with the row count (the last gram entry) and spares the intercept.
    penalty = np.full(width, ridge * max(gram[-1, -1], 1))
    penalty[-1] = 1e-9
    return np.linalg.solve(gram + np.diag(penalty), values[len(rows):])


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of ``good`` by pooling neighbours that violate the order.

    Empty bins take the value interpolated between the pools beside them.
    """
    used = np.flatnonzero(total)
    if not len(used):
        return np.full(len(total), 0.5)
    pools: list[list[float]] = []  # good, total, bins
    for k in used:
        pools.append([good[k], total[k], 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    values = np.repeat([g / t for g, t, _ in pools], [int(n) for _, _, n in pools])
    return np.interp(np.arange(len(total)), used, values)


def fit_quality(stats: DataFrame, labels: DataFrame, features: int = 192, width: float = 2.5,
                ridge: float = 1e-5, seed: int = 7) -> QualityModel:
    """Learn to predict ``labels.quality`` (0 or 1) from the ``shape`` of ``stats``.

    ``stats`` comes from ``text_statistics``; rows without a label, and labels that are
    null, are left out. ``width`` is the kernel's width in standard deviations. Without
    any labelled row every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    training = stats.select("doc_id", "shape").join(known, "doc_id").select("shape", "quality")
    d = len(MEASURES)
    moments = training.agg(*[f(F.col("shape")[k]) for f in (F.avg, F.stddev_pop) for k in range(d)]).first()
    moments = np.array([0.0 if v is None else v for v in moments])
    random = np.random.default_rng(seed)
    model = QualityModel(moments[:d], np.maximum(moments[d:], 1e-3),
                         random.normal(size=(d, features)) / width,
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1),
                         np.full(SCORE_BINS, 0.5))
    model = QualityModel(**{**vars(model), "weights": _solve(training, model, ridge)})
    binned = training.withColumn("bin", F.arrow_udf(
        lambda shape: pa.array(model.bins(_matrix(shape))), "long")("shape"))
    counts = binned.groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("total")).collect()
    good, total = np.zeros(SCORE_BINS), np.zeros(SCORE_BINS)
    for row in counts:
        good[row.bin], total[row.bin] = row.good, row.total
    return QualityModel(**{**vars(model), "bin_scores": isotonic(good, total)})


def score_statistics(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: ``shape`` arrays of ``text_statistics`` to scores from 0 to 1."""
    return F.arrow_udf(lambda shape: pa.array(model.score(_matrix(shape))), T.DoubleType())


def score_text(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: whole texts (null counts as empty) to scores from 0 to 1."""
    return F.arrow_udf(lambda text: pa.array(model.score(shapes_of(text))), T.DoubleType())
