"""A support vector classifier with curved boundaries.

The radial basis kernel compares all pairs of rows. Random waves across the
standardised measurements have inner products close to it, so a linear classifier
on enough of them draws nearly the same boundary in time linear in the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.operators.classifiers import assembler
from roomsense.schema import LABEL, MEASUREMENTS

WAVES = 200
#: How fast likeness falls with squared distance.
GAMMA = 0.5
PENALTY = 1e-4


class RandomWaves(Transformer, HasInputCol, HasOutputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a vector of cosines of random directions, whose inner products
    approach exp(-gamma * squared distance)."""

    waves = Param(Params._dummy(), "waves", "number of cosines", TypeConverters.toInt)
    gamma = Param(Params._dummy(), "gamma", "how fast likeness falls with squared distance", TypeConverters.toFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        waves, gamma = self.getOrDefault("waves"), self.getOrDefault("gamma")
        rng = np.random.default_rng(self.getSeed())
        directions = rng.normal(0, np.sqrt(2 * gamma), (waves, len(MEASUREMENTS)))
        phases = rng.uniform(0, 2 * np.pi, waves)
        places = [F.col("_x")[i] for i in range(len(MEASUREMENTS))]

        def wave(direction: np.ndarray, phase: float) -> F.Column:
            return F.cos(sum((F.lit(float(w)) * x for w, x in zip(direction, places, strict=True)), F.lit(float(phase))))

        scale = float(np.sqrt(2 / waves))
        cosines = F.array(*(wave(d, p) * scale for d, p in zip(directions, phases, strict=True)))
        with_places = df.withColumn("_x", vector_to_array(self.getInputCol()))
        return with_places.withColumn(self.getOutputCol(), array_to_vector(cosines)).drop("_x")


def random_waves(seed: int) -> RandomWaves:
    stage = RandomWaves()
    return stage._set(inputCol="scaled", outputCol="waves", seed=seed, waves=WAVES, gamma=GAMMA)


def kernel_classifier(label: str = LABEL, seed: int = 42) -> Pipeline:
    """Stages that give ``svm_margin``, positive for class 1, and from it alone
    ``probability``, which never falls as the margin rises."""
    return Pipeline(
        stages=[
            assembler(),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            random_waves(seed),
            LinearSVC(featuresCol="waves", labelCol=label, maxIter=100, regParam=PENALTY, standardization=False,
                      rawPredictionCol="svm_raw", predictionCol="svm_prediction"),
            VectorSlicer(inputCol="svm_raw", outputCol="svm_margin", indices=[1]),
            LogisticRegression(featuresCol="svm_margin", labelCol=label,
                               lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0])),
        ]
    )
