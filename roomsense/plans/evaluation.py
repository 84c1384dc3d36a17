"""Models that check data and each other: suspicious labels, the gain from more
training days, and classifiers with curved boundaries."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.codec import is_labeled, is_valid_reading, utc_day
from roomsense.functions.scoring import probability_of
from roomsense.operators.classifiers import DEFAULT_SEED, HIDDEN_LAYERS
from roomsense.operators.gradients import fit_logistic_models, fit_perceptron
from roomsense.operators.kernel import kernel_classifier
from roomsense.operators.metrics import confusion_columns
from roomsense.operators.registry import ModelRegistry
from roomsense.operators.store import hash_split
from roomsense.plans.scoring import training_readings_with_time, usable_stored
from roomsense.schema import LABEL, MEASUREMENTS
from roomsense.session import materialised, new_run_dir

FOLDS = 5
TRAIN_SHARE = 0.75


def is_finite() -> Column:
    """Whether no measurement is infinite."""
    return F.greatest(*(F.abs(m) for m in MEASUREMENTS)) < float("inf")


def model_table(spark: SparkSession, models: list[tuple]) -> DataFrame:
    """Coefficients and intercepts by ``group`` and ``trained_on``."""
    return spark.createDataFrame(
        [(g, name, [float(c) for c in coefficients], float(intercept)) for g, name, coefficients, intercept in models],
        "group int, trained_on string, coefficients array<double>, intercept double",
    )


def probability_by_table() -> Column:
    """The chance of label 1 by the model that was joined to the row."""
    terms = (F.col("coefficients")[i] * F.col(m).cast("double") for i, m in enumerate(MEASUREMENTS))
    return probability_of(sum(terms, F.col("intercept")))


def label_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each stored label is to a model that never saw that reading.
    Equal readings share a fold, so no copy of one helps to judge it."""
    values = (F.col(m) + F.lit(0.0) for m in MEASUREMENTS)  # makes -0.0 and 0.0 equal
    fold = F.pmod(F.xxhash64(*values), F.lit(FOLDS)).cast("int")
    rows = usable_stored(spark, data_dir).where(is_finite()).withColumn("group", fold)
    rows = materialised(rows.select("id", "group", LABEL, *MEASUREMENTS), "label-check")
    coefficients, intercepts = fit_logistic_models(rows, ~np.eye(FOLDS, dtype=bool))
    models = model_table(spark, [(g, "others", *m) for g, m in enumerate(zip(coefficients, intercepts, strict=True))])
    judged = rows.join(F.broadcast(models), "group").withColumn("probability", probability_by_table())
    own = F.when(F.col(LABEL) == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return judged.select("id", F.col("group").alias("fold"), LABEL, "probability", own.alias("label_probability"))


def retraining_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the confusion counts of a model trained on all earlier days
    and of one trained on the last of them."""
    readings = training_readings_with_time(spark, data_dir).where(is_valid_reading() & is_finite() & is_labeled())
    rows = materialised(readings.select(utc_day("timestamp").alias("day"), LABEL, *MEASUREMENTS), "backtest")
    sizes = rows.groupBy("day").count().orderBy("day").collect()
    schema = "day date, trained_on string, train_rows bigint, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint"
    if len(sizes) < 2:
        return spark.createDataFrame([], schema)
    days, counts = [r["day"] for r in sizes], np.array([r["count"] for r in sizes])
    places = spark.createDataFrame(list(zip(days, range(len(days)), strict=True)), "day date, group int")
    rows = rows.join(F.broadcast(places), "day")
    earlier = np.tri(len(days), k=-1, dtype=bool)[1:]
    uses = np.concatenate([earlier, np.eye(len(days), dtype=bool)[:-1]])
    coefficients, intercepts = fit_logistic_models(rows, uses)
    tested = [(g, name) for name in ("all", "last") for g in range(1, len(days))]
    models = model_table(spark, [(*t, *m) for t, m in zip(tested, zip(coefficients, intercepts, strict=True), strict=True)])
    trained = spark.createDataFrame([(*t, int(n)) for t, n in zip(tested, uses @ counts, strict=True)], "group int, trained_on string, train_rows bigint")
    prediction = (probability_by_table() > 0.5).cast("int")
    cells = {k: c.cast("bigint").alias(k) for k, c in confusion_columns(prediction, F.col(LABEL)).items()}
    tests = rows.join(F.broadcast(models.join(trained, ["group", "trained_on"])), "group")
    return tests.groupBy("day", "trained_on", "train_rows").agg(F.count("*").alias("test_rows"), *cells.values()).select(
        "day", "trained_on", "train_rows", "test_rows", "tn", "fp", "fn", "tp"
    )


def split_readings(readings: DataFrame) -> DataFrame:
    """Usable finite readings, about three quarters of the ids for training."""
    return hash_split(readings.where(is_finite()), ["id"], TRAIN_SHARE, DEFAULT_SEED)


def saved_and_loaded(spark: SparkSession, model: PipelineModel, purpose: str) -> PipelineModel:
    """The model as read back from a new version of it."""
    registry = ModelRegistry(spark, new_run_dir(spark, purpose))
    return registry.load(registry.save(model, {"algorithm": purpose}).version)


def perceptron_predictions(readings: DataFrame) -> DataFrame:
    """Every reading classified by a perceptron with ReLU units, fitted to the
    training rows and saved."""
    rows = split_readings(readings)
    fitted = fit_perceptron(rows.where("split = 'train'"), HIDDEN_LAYERS)
    model = saved_and_loaded(readings.sparkSession, PipelineModel(stages=[fitted]), "perceptron")
    return model.transform(rows).select(
        "id", "split", LABEL, "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )


def mlp_relu_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings classified by a perceptron with three layers of ReLU units."""
    return perceptron_predictions(usable_stored(spark, data_dir))


def kernel_predictions(readings: DataFrame) -> DataFrame:
    """Every reading classified by a support vector classifier with a radial
    basis kernel, fitted to the training rows and saved."""
    rows = split_readings(readings)
    train = materialised(rows.where("split = 'train'"), "kernel-rows")
    model = saved_and_loaded(readings.sparkSession, kernel_classifier().fit(train), "kernel-svm")
    margin, chance = vector_to_array("svm_margin")[0], vector_to_array("probability")[1]
    return model.transform(rows).select(
        "id", "split", LABEL, margin.alias("margin"), chance.alias("probability"), (margin > 0).cast("int").alias("prediction")
    )


def svm_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings classified by a support vector classifier with a kernel."""
    return kernel_predictions(usable_stored(spark, data_dir))
