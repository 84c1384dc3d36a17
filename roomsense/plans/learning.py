"""Training, evaluation and persistence of occupancy classifiers."""

from __future__ import annotations

import logging
import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.operators import classifiers as clf
from roomsense.operators import history as hist
from roomsense.operators import neighbours as knn
from roomsense.operators.metrics import auc_by_group, auc_hard, confusion
from roomsense.operators.registry import ModelRegistry
from roomsense.operators.store import hash_split
from roomsense.plans.history import history_rows, quarantine_lines
from roomsense.plans.scoring import usable_stored
from roomsense.plans.topics import valid_live_readings
from roomsense.schema import LABEL, MEASUREMENTS
from roomsense.session import materialised, new_run_dir

log = logging.getLogger(__name__)

HOLD_OUT_TRAIN_SHARE = 0.75
TRAINING_JOB_TRAIN_SHARE = 0.8
#: Labeled rows for each task that passes over them again and again.
PASS_ROWS = 100_000


def _split(df: DataFrame, key_cols, share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    s = hash_split(df, key_cols, share, seed)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def logistic_info(model, train_rows: int, metrics: dict | None = None) -> dict:
    """The saved-version record of a fitted assembler + logistic pipeline."""
    lr = model.stages[-1]
    return {
        "algorithm": "LR",
        "feature_names": list(MEASUREMENTS),
        "coefficients": [float(c) for c in lr.coefficients.toArray()],
        "intercept": float(lr.intercept),
        "threshold": float(lr.getThreshold()),
        "train_rows": int(train_rows),
        **(metrics or {}),
    }


def train_test_split(spark: SparkSession, data_dir: str, seed: int = clf.DEFAULT_SEED) -> DataFrame:
    """Each usable stored id sent to 'train' (about 80%) or 'test' by a hash of
    the id and a seed; repeatable across runs, partitionings and subsets."""
    return hash_split(usable_stored(spark, data_dir).select("id"), ["id"], 0.8, seed)


def fit_logistic_regression(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """Fit the unregularised logistic model on all usable stored readings, save
    it as a new committed version and report coefficients in original units."""
    rows = usable_stored(spark, data_dir).cache()
    try:
        n = rows.count()
        model = clf.fit("LR", rows)
    finally:
        rows.unpersist()
    registry = ModelRegistry(spark, registry_root or new_run_dir(spark, "models"))
    info = logistic_info(model, n)
    saved = registry.save(model, info)
    log.info("saved logistic model version %d", saved.version)
    terms = list(zip(MEASUREMENTS, info["coefficients"])) + [("intercept", info["intercept"])]
    return spark.createDataFrame(terms, "term string, coefficient double")


def held_out_counts(train: DataFrame, test: DataFrame, name: str, key_cols, n_train: int, n_rows: int, seed: int) -> list[Row]:
    """Fits ``name`` on the training rows and reports on the test rows."""
    if name == "KNN":
        if "id" not in train.columns:
            # Distance ties are broken by a row id; lines without one get a
            # hash of their key and values.
            train = train.withColumn("id", F.xxhash64(*[F.col(c) for c in train.columns]))
        truth = test.withColumnRenamed(LABEL, "_truth")
        votes = knn.knn_votes(train, truth, knn.knn_k(n_rows), key_cols=list(key_cols) + ["_truth"])
        scored = votes.withColumnRenamed("_truth", LABEL)
    else:
        scored = clf.predictions(clf.fit(name, train, seed=seed), test, keep=[LABEL])
    return clf.hold_out_report(scored, n_train).collect()


def hold_out(
    spark: SparkSession, data: DataFrame, name: str, key_cols, share: float = HOLD_OUT_TRAIN_SHARE,
    seed: int = clf.DEFAULT_SEED, k_rows: int | None = None,
) -> DataFrame:
    """Fit ``name`` on the hash-split training side and report on the test side."""
    clf.check_name(name)
    train, test = _split(data, key_cols, share, seed)
    train = train.cache()
    try:
        n_train = train.count()
        n_rows = k_rows if k_rows is not None or name != "KNN" else data.count()
        report = held_out_counts(train, test, name, key_cols, n_train, n_rows, seed)
    finally:
        train.unpersist()
    return spark.createDataFrame(
        report, "train_rows bigint, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double"
    )


def _stored_hold_out(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return hold_out(spark, usable_stored(spark, data_dir), name, ["id"])


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (depth 5, Gini) on stored readings, 75/25 repeatable hold-out."""
    return _stored_hold_out(spark, data_dir, "DT")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 10 trees on stored readings, 75/25 repeatable hold-out."""
    return _stored_hold_out(spark, data_dir, "RF")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 of depth 3) on stored readings, 75/25 hold-out."""
    return _stored_hold_out(spark, data_dir, "GB")


def svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM with Platt-calibrated probabilities on stored readings, 75/25 hold-out."""
    return _stored_hold_out(spark, data_dir, "SVM")


def mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer perceptron (hidden 8, 8, 8; 500 iterations) on stored readings."""
    return _stored_hold_out(spark, data_dir, "MLP")


def fit_by_name(spark: SparkSession, data_dir: str, model: str = "LR") -> DataFrame:
    """Fit one classifier chosen by abbreviation; unknown names raise ValueError."""
    clf.check_name(model)
    report = _stored_hold_out(spark, data_dir, model)
    return report.select(F.lit(model).alias("model"), "*")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes parameters: class priors, per-class means and
    population variances of each measurement (one aggregation pass)."""
    rows = usable_stored(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for m in MEASUREMENTS:
        v = F.col(m).cast("double")
        aggs += [F.avg(v).alias(f"{m}__mean"), F.var_pop(v).alias(f"{m}__var")]
    per_class = rows.groupBy(LABEL).agg(*aggs)
    total = F.sum("_n").over(Window.partitionBy())
    per_class = per_class.withColumn("prior", F.col("_n") / total)
    features = F.explode(
        F.array(*[F.struct(F.lit(m).alias("feature"), F.col(f"{m}__mean").alias("mean"),
                           F.col(f"{m}__var").alias("variance")) for m in MEASUREMENTS])
    )
    return per_class.select(F.col(LABEL).cast("int").alias("label"), "prior", features.alias("_f")).select(
        "label", "_f.feature", "prior", "_f.mean", "_f.variance"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote of the k nearest usable stored readings for each valid live reading,
    k = floor(sqrt(training + test rows)), unscaled Euclidean distance."""
    train = usable_stored(spark, data_dir)
    test = materialised(valid_live_readings(spark, data_dir), "live-readings")
    k = knn.knn_k(train.count() + test.count())
    return knn.knn_votes(train, test, k)


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate nearest-neighbour votes for every valid live reading, with
    candidates from random-projection cells instead of all training rows."""
    train = usable_stored(spark, data_dir)
    test = materialised(valid_live_readings(spark, data_dir), "live-readings")
    k = knn.knn_k(train.count() + test.count())
    return knn.knn_votes_approx(train, test, k)


def knn_approx_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the approximate vote of a live reading equals the exact one,
    in one row, to choose the size and number of projection cells.

    The searches run one after the other, so that tasks need the memory of one.
    """
    train = usable_stored(spark, data_dir)
    test = materialised(valid_live_readings(spark, data_dir).withColumn("row", F.monotonically_increasing_id()), "live-readings")
    k = knn.knn_k(train.count() + test.count())
    exact, approx = (
        materialised(votes(train, test, k, ["row"]).select("row", F.col("prediction").alias(name)), f"{name}-votes")
        for votes, name in ((knn.knn_votes, "exact"), (knn.knn_votes_approx, "approx"))
    )
    agreeing = F.count_if(F.col("exact") == F.col("approx"))
    return exact.join(approx, "row").agg(
        F.count("*").alias("readings"), F.count_if(F.col("exact") == 1).alias("exact_ones"),
        F.count_if(F.col("approx") == 1).alias("approx_ones"), agreeing.alias("agreeing"),
        F.try_divide(agreeing, F.count("*")).alias("share"),
    )


def model_save_load(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """Fit the logistic model, save it as a new version with a completion
    marker, load it back and score every usable row with both."""
    rows = usable_stored(spark, data_dir)
    model = clf.fit("LR", rows)
    registry = ModelRegistry(spark, registry_root or new_run_dir(spark, "models"))
    saved = registry.save(model, logistic_info(model, rows.count()))
    loaded = registry.load(saved.version)
    a = clf.predictions(model, rows, keep=["id"])
    b = clf.predictions(loaded, rows, keep=["id"]).select(
        "id", F.col("probability").alias("probability_loaded"), F.col("prediction").alias("prediction_loaded")
    )
    return a.join(b, "id").select("id", "probability", "prediction", "probability_loaded", "prediction_loaded")


def usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.usable_lines(history_rows(spark, data_dir), labeled=True)


def history_training_job(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """Train the logistic model on labeled history (80/20 repeatable split),
    evaluate it on the hold-out and save it as a new committed version."""
    run = new_run_dir(spark, "history-training")
    history = history_rows(spark, data_dir)
    quarantine_lines(history, labeled=True).write.mode("overwrite").parquet(f"{run}/quarantine")
    usable = hist.usable_lines(history, labeled=True)
    train, test = _split(usable, ["file_name", "line_no"], TRAINING_JOB_TRAIN_SHARE, clf.DEFAULT_SEED)
    train = train.cache()
    n_train = train.count()
    model = clf.fit("LR", train)
    train.unpersist()
    scored = clf.predictions(model, test, keep=[LABEL]).withColumnRenamed(LABEL, "label").cache()
    c = confusion(scored).collect()[0]
    auc = auc_by_group(scored.withColumn("_g", F.lit(0)), ["_g"], "probability", "label").collect()
    scored.unpersist()
    tn, fp, fn, tp = (int(c[k]) for k in ("tn", "fp", "fn", "tp"))
    hard = auc_hard(tn, fp, fn, tp)
    soft = auc[0]["auc"] if auc else None
    registry = ModelRegistry(spark, registry_root or f"{run}/models")
    registry.save(model, logistic_info(model, n_train, {"auc": soft, "auc_hard": hard}))
    return spark.createDataFrame(
        [(n_train, tn + fp + fn + tp, tn, fp, fn, tp, hard, soft)],
        "train_rows bigint, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, auc_hard double, auc double",
    )


def compare_models(
    spark: SparkSession, data: DataFrame, key_cols, names=tuple(clf.MODEL_TITLES), seed: int = clf.DEFAULT_SEED
) -> DataFrame:
    """Fit every named classifier on one shared split and report each one.

    Boosted trees and perceptrons pass over the training rows hundreds of times,
    and each pass is a short job. So the rows are kept in as few partitions as
    their number asks for, and the classifiers are fitted at the same time.
    """
    for n in names:
        clf.check_name(n)
    data = materialised(data.select(*key_cols, *MEASUREMENTS, LABEL), "labeled-rows")
    n_rows = data.count()
    train, test = _split(data, key_cols, HOLD_OUT_TRAIN_SHARE, seed)
    train = train.coalesce(max(1, math.ceil(n_rows / PASS_ROWS))).cache()

    def report(name: str) -> tuple:
        r = held_out_counts(train, test, name, key_cols, n_train, n_rows, seed)[0]
        acc = round(100.0 * (r["tn"] + r["tp"]) / r["test_rows"], 6) if r["test_rows"] else None
        return name, clf.MODEL_TITLES[name], r["tn"], r["fp"], r["fn"], r["tp"], acc

    try:
        n_train = train.count()
        with ThreadPool(max(1, len(names))) as pool:
            reports = pool.map(inheritable_thread_target(spark)(report), names, chunksize=1)
    finally:
        train.unpersist()
    return spark.createDataFrame(
        reports, "model string, title string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy_pct double"
    )


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight classifiers on one shared 75/25 split of labeled history lines."""
    return compare_models(spark, usable_history(spark, data_dir), ["file_name", "line_no"])
