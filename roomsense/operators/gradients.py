"""Models fitted by sums over all rows, one pass at a time.

Each partition adds up what its rows contribute, so only a few numbers for each
weight reach the driver, whatever the size of the data.

* :func:`fit_logistic_models` fits many logistic regressions at once, each to its
  own choice of row groups, with one pass for a step of all of them.
* :class:`Perceptron` is a multilayer perceptron with ReLU units, trained by Adam.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.schema import LABEL, MEASUREMENTS
from roomsense.session import materialised

#: Standardised measurements beyond this count as this, so that sensor faults
#: don't outweigh all other readings.
FARTHEST = 6.0


def summed(rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], length: int) -> np.ndarray:
    """The sum over all rows of the ``length`` numbers that ``part`` gives for
    each batch of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length)
        for batch in batches:
            total += part(batch)
        yield pd.DataFrame({"place": np.arange(length), "value": total})

    out = np.zeros(length)
    for place, value in rows.mapInPandas(run, "place int, value double").groupBy("place").sum("value").collect():
        out[place] = value
    return out


def moments(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each measurement; 1 for one that never varies."""
    found = rows.agg(*(f(m) for f in (F.avg, F.stddev_pop) for m in MEASUREMENTS)).first()
    mean, spread = np.array([v or 0.0 for v in found]).reshape(2, -1)
    return mean, np.where(spread > 0, spread, 1.0)


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


# ------------------------------------------------------------ logistic models


def fit_logistic_models(rows: DataFrame, uses: np.ndarray, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Unregularised logistic regressions by Newton's method.

    ``rows`` has the measurements, a 0/1 label and ``group``, a number from 0 on.
    Model m is fitted to the groups g with ``uses[m, g]``. Returns each model's
    coefficients and intercept. If all its rows have one label, the intercept is
    infinite, so that it always predicts that one; without rows it is 0. Where
    classes separate there is no best fit, and the last step counts.
    """
    width, models = len(MEASUREMENTS) + 1, len(uses)
    mean, spread = moments(rows)
    counts = np.zeros((uses.shape[1], 2))
    for group, label, n in rows.groupBy("group", LABEL).count().collect():
        counts[group, label] = n
    seen = uses @ counts
    open_models = np.flatnonzero(seen.min(axis=1) > 0)

    def scaled(batch: pd.DataFrame) -> np.ndarray:
        return np.column_stack([(batch[list(MEASUREMENTS)].to_numpy(np.float64) - mean) / spread, np.ones(len(batch))])

    def step_sums(weights: np.ndarray, active: np.ndarray) -> Callable[[pd.DataFrame], np.ndarray]:
        def part(batch: pd.DataFrame) -> np.ndarray:
            x, y = scaled(batch), batch[LABEL].to_numpy(np.float64)[:, None]
            used, margin = uses[active][:, batch["group"].to_numpy()].T, x @ weights[active].T
            p = chance(margin)
            loss = (used * (np.logaddexp(0, margin) - y * margin)).sum(axis=0)[:, None]
            slope = (used * (p - y)).T @ x
            bend = (used * p * (1 - p)).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            return np.hstack([loss, slope, bend]).ravel()

        return part

    weights, best = np.zeros((models, width)), np.zeros((models, width))
    least, step = np.full(models, np.inf), np.zeros((models, width))
    active = open_models
    for _ in range(steps):
        if not len(active):
            break
        sums = summed(rows, step_sums(weights, active), len(active) * (1 + width + width * width)).reshape(len(active), -1)
        going = []
        for m, (loss, *rest) in zip(active, sums, strict=True):
            if not loss <= least[m] * (1 + 1e-12):  # too far: half the step
                step[m] /= 2
            else:
                gain = least[m] - loss
                least[m], best[m] = loss, weights[m]
                slope, bend = np.array(rest[:width]), np.array(rest[width:]).reshape(width, width)
                step[m] = -np.linalg.lstsq(bend + 1e-12 * np.trace(bend) * np.eye(width), slope, rcond=None)[0]
                if gain <= 1e-10 * loss or loss < 1e-6:
                    continue
            weights[m] = best[m] + step[m]
            if np.abs(step[m]).max() > 1e-9:
                going.append(m)
        active = np.array(going, np.int64)
    coefficients = best[:, :-1] / spread
    intercepts = best[:, -1] - coefficients @ mean
    one_label = (seen.min(axis=1) == 0) & (seen.max(axis=1) > 0)
    return coefficients, np.where(one_label, np.where(seen[:, 1] > 0, np.inf, -np.inf), intercepts)


# ------------------------------------------------------------ perceptron


class Perceptron(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted perceptron: adds ``probability``, the chance of label 1."""

    sizes = Param(Params._dummy(), "sizes", "units of each layer", TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "all layers' weights and offsets", TypeConverters.toListFloat)
    mean = Param(Params._dummy(), "mean", "mean of each measurement", TypeConverters.toListFloat)
    spread = Param(Params._dummy(), "spread", "deviation of each measurement", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        layers = layered(np.array(self.getOrDefault("weights")), self.getOrDefault("sizes"))
        mean, spread = np.array(self.getOrDefault("mean")), np.array(self.getOrDefault("spread"))

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            x = np.clip((np.column_stack(columns) - mean) / spread, -FARTHEST, FARTHEST)
            return pd.Series(chance(outputs(x, layers)[-1][:, 0]))

        return df.withColumn("probability", probability(*(F.col(m).cast("double") for m in MEASUREMENTS)))


def layered(weights: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Each layer's matrix, offsets in its last row."""
    layers, at = [], 0
    for a, b in pairwise(sizes):
        layers.append(weights[at : at + (a + 1) * b].reshape(a + 1, b))
        at += (a + 1) * b
    return layers


def outputs(x: np.ndarray, layers: list[np.ndarray]) -> list[np.ndarray]:
    """The input and every layer's output; all but the last are cut at 0."""
    found = [x]
    for i, layer in enumerate(layers, 1):
        x = found[-1] @ layer[:-1] + layer[-1]
        found.append(np.maximum(x, 0) if i < len(layers) else x)
    return found


def slopes(x: np.ndarray, y: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """How the loss of these rows changes with each weight."""
    found, result = outputs(x, layers), []
    error = chance(found[-1]) - y[:, None]
    for layer, before in zip(reversed(layers), reversed(found[:-1]), strict=True):
        result.append(np.vstack([before.T @ error, error.sum(axis=0)]).ravel())
        error = (error @ layer[:-1].T) * (before > 0)
    return np.concatenate(result[::-1])


def fit_perceptron(train: DataFrame, hidden: tuple[int, ...], passes: int = 150, pace: float = 0.05, seed: int = 42) -> Perceptron:
    """Trains on the measurements and the 0/1 label, with one Adam step for each
    pass over all rows."""
    rows = materialised(train.select(*(F.col(m).cast("double").alias(m) for m in MEASUREMENTS), LABEL), "perceptron-rows")
    mean, spread = moments(rows)
    count = max(rows.count(), 1)
    sizes, rng = [len(MEASUREMENTS), *hidden, 1], np.random.default_rng(seed)
    start = [np.vstack([rng.normal(0, np.sqrt(2 / a), (a, b)), np.zeros((1, b))]) for a, b in pairwise(sizes)]
    weights = np.concatenate([layer.ravel() for layer in start])

    def part_of(layers: list[np.ndarray]) -> Callable[[pd.DataFrame], np.ndarray]:
        def part(batch: pd.DataFrame) -> np.ndarray:
            x = np.clip((batch[list(MEASUREMENTS)].to_numpy() - mean) / spread, -FARTHEST, FARTHEST)
            return slopes(x, batch[LABEL].to_numpy(np.float64), layers)

        return part

    first, second = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, passes + 1):
        slope = summed(rows, part_of(layered(weights, sizes)), len(weights)) / count
        # In single precision the order in which rows were added doesn't show.
        slope = slope.astype(np.float32).astype(np.float64)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope * slope
        weights = weights - pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model = Perceptron()
    model._set(sizes=sizes, weights=weights.tolist(), mean=mean.tolist(), spread=spread.tolist())
    return model
