"""Metrics, scoring with fixed coefficients, nearest neighbours and fitting."""

import itertools
import math
import random
import re
import threading

import numpy as np

from roomsense.functions.scoring import LinearModel
from roomsense.plans import learning
from roomsense.schema import MEASUREMENTS

MEAS = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_linear_model_scores_as_written(spark):
    row = {"version": 7, "saved_at": None, "algorithm": "LR", "train_rows": 1, "committed": True,
           "feature_names": ["Light", "Temperature", "Humidity", "HumidityRatio", "CO2"],
           "coefficients": [0.0138, 0.227, -0.0052, 282.0, 0.003], "intercept": -11.8, "threshold": 0.5}
    model = LinearModel.from_row(row)
    readings = [(21.0, 25.0, 400.0, 700.0, 0.004), (20.0, 20.0, 0.0, 420.0, 0.003)]
    df = spark.createDataFrame(readings, ", ".join(f"{m} float" for m in MEAS))
    got = df.select(model.probability().alias("p"), model.prediction().alias("y")).collect()
    for r, vals in zip(got, readings):
        vals32 = [float(np.float32(v)) for v in vals]
        p, y = model.predict_row(dict(zip(MEAS, vals32)))
        assert math.isclose(r.p, p, rel_tol=1e-12) and r.y == y


def knn_frame(spark, train, test):
    tr = spark.createDataFrame(
        [(i, float(x), 0.0, 0.0, 0.0, 0.0, y) for i, (x, y) in enumerate(train)],
        "id long, Temperature double, Humidity double, Light double, CO2 double, HumidityRatio double, Occupancy int",
    )
    te = spark.createDataFrame(
        [(0, i, float(x), 0.0, 0.0, 0.0, 0.0) for i, x in enumerate(test)],
        "partition int, offset long, Temperature double, Humidity double, Light double, CO2 double, HumidityRatio double",
    )
    return tr, te


def occupancy_rows(n, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        busy = rnd.random() < 0.3
        rows.append((i, rnd.gauss(21.5 if busy else 20.3, 0.5), rnd.gauss(26, 4), max(0.0, rnd.gauss(450 if busy else 20, 60)),
                     rnd.gauss(800 if busy else 440, 80), rnd.gauss(0.0042, 0.0006), int(busy if rnd.random() > 0.03 else not busy)))
    return rows


def test_classifiers_are_compared_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def counts(train, test, name, *_):
        both.wait()
        return [{"tn": train.count(), "fp": 0, "fn": 0, "tp": test.count(), "test_rows": 1}]

    monkeypatch.setattr(learning, "held_out_counts", counts)
    data = spark.range(100).selectExpr("id", *(f"double(id) {m}" for m in MEASUREMENTS), "int(id % 2) Occupancy")
    rows = learning.compare_models(spark, data, ["id"], ["DT", "NB"]).collect()
    assert [r["model"] for r in rows] == ["DT", "NB"]
    assert len({(r["tn"], r["tp"]) for r in rows}) == 1 and rows[0]["tn"] + rows[0]["tp"] == 100
