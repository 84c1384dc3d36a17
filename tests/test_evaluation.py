"""Fits over partitions against fits in one place, and boundaries that are not
straight."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.operators import gradients
from roomsense.plans import evaluation
from roomsense.schema import MEASUREMENTS


def newton(x, y):
    """An unregularised logistic fit: weights, the intercept last."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    z, w = np.column_stack([(x - mean) / spread, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]), z.T @ (p - y))
    w[:-1] /= spread
    w[-1] -= w[:-1] @ mean
    return w


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return evaluation.usable_stored(spark, f"{data_root}/sf0.01").where(evaluation.is_finite())


def test_many_logistic_fits_at_once(spark, stored):
    rows = stored.withColumn("group", (F.col("id") % 3).cast("int"))
    # Group 3 has one label only, group 4 has no rows.
    rows = rows.unionByName(rows.where("Occupancy = 1").withColumn("group", F.lit(3)))
    uses = np.array([[1, 1, 0, 0, 0], [0, 0, 1, 0, 0], [1, 1, 1, 0, 1], [0, 0, 0, 1, 0], [0, 0, 0, 0, 1]], bool)
    coefficients, intercepts = gradients.fit_logistic_models(rows.repartition(5), uses)
    table = rows.toPandas()
    for m in range(3):
        used = table[table["group"].isin(np.flatnonzero(uses[m]))]
        w = newton(used[list(MEASUREMENTS)].to_numpy(float), used["Occupancy"].to_numpy(float))
        x = used[list(MEASUREMENTS)].to_numpy(float)
        ours, best = (1 / (1 + np.exp(-(x @ c + i))) for c, i in ((coefficients[m], intercepts[m]), (w[:-1], w[-1])))
        assert np.abs(ours - best).max() < 1e-4
    assert intercepts[3] == np.inf and not coefficients[3:].any() and intercepts[4] == 0


def test_labels_judged_by_other_folds(spark, data_root, stored):
    got = evaluation.label_check_job(spark, f"{data_root}/sf0.01").toPandas().set_index("id")
    table = stored.toPandas().set_index("id")
    assert len(got) == len(table) and (got["Occupancy"] == table["Occupancy"]).all()
    assert (table.assign(fold=got["fold"]).groupby(list(MEASUREMENTS))["fold"].nunique() == 1).all()
    x, y = table[list(MEASUREMENTS)].to_numpy(float), table["Occupancy"].to_numpy(float)
    fold = got["fold"].reindex(table.index).to_numpy()
    for f in range(5):
        w = newton(x[fold != f], y[fold != f])
        best = 1 / (1 + np.exp(-(x[fold == f] @ w[:-1] + w[-1])))
        assert np.abs(got["probability"].reindex(table.index[fold == f]) - best).max() < 1e-3
    assert np.allclose(got["label_probability"], np.where(got["Occupancy"] == 1, got["probability"], 1 - got["probability"]))


def test_backtest_equals_separate_fits(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = evaluation.retraining_backtest_job(spark, folder).collect()
    rows = evaluation.training_readings_with_time(spark, folder).where(evaluation.is_valid_reading() & evaluation.is_labeled())
    table = rows.select("Occupancy", *MEASUREMENTS, F.to_date("timestamp").alias("day")).toPandas()
    days = sorted(table["day"].unique())
    assert len(got) == 2 * (len(days) - 1)
    x, y = table[list(MEASUREMENTS)].to_numpy(float), table["Occupancy"].to_numpy(float)
    for r in [r for r in got if days.index(r.day) in (3, 9, len(days) - 1)]:
        place = days.index(r.day)
        used = table["day"].isin(days[:place] if r.trained_on == "all" else [days[place - 1]]).to_numpy()
        tested = (table["day"] == r.day).to_numpy()
        w = newton(x[used], y[used])
        said = x[tested] @ w[:-1] + w[-1] > 0
        assert (r.train_rows, r.test_rows, r.tn + r.fp) == (used.sum(), tested.sum(), (y[tested] == 0).sum())
        assert abs(r.tp - (said & (y[tested] == 1)).sum()) <= 2 and abs(r.fp - (said & (y[tested] == 0)).sum()) <= 2


def accuracy(scored):
    return scored.where("split = 'test'").agg(F.avg((F.col("prediction") == F.col("Occupancy")).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def banded(stored):
    """Stored readings labelled 1 where Humidity lies between its quartiles."""
    low, high = stored.agg(F.percentile("Humidity", F.array(F.lit(0.25), F.lit(0.75)))).first()[0]
    return stored.withColumn("Occupancy", F.col("Humidity").between(low, high).cast("int"))


def test_perceptron_learns_a_band(banded):
    scored = evaluation.perceptron_predictions(banded).cache()
    assert accuracy(scored) > 0.9
    again = evaluation.perceptron_predictions(banded.repartition(7, "Light")).select("id", F.col("probability").alias("p"))
    assert scored.join(again, "id").agg(F.max(F.abs(F.col("probability") - F.col("p")))).first()[0] < 1e-3


def test_kernel_classifier_learns_a_band(banded):
    scored = evaluation.kernel_predictions(banded).toPandas().sort_values("margin")
    held_out = scored[scored["split"] == "test"]
    assert (held_out["prediction"] == held_out["Occupancy"]).mean() > 0.9
    assert scored["probability"].is_monotonic_increasing
    assert ((scored["margin"] > 0) == (scored["prediction"] == 1)).all()
