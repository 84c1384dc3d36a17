"""Scoring with saved model versions, and the metrics that track them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.codec import decode_reading, is_labeled, is_valid_reading, reading_fields, utc_day, utc_hour, once
from roomsense.functions.scoring import LinearModel, all_committed, newest_committed, prediction_of, probability_of, score
from roomsense.operators import outliers as out
from roomsense.operators.messages import decode_keyed
from roomsense.operators.metrics import auc_by_group, confusion_columns
from roomsense.plans.history import history_fences, history_rows
from roomsense.plans.topics import live_readings, live_records, training_readings
from roomsense.schema import LABEL, MEASUREMENTS
from roomsense.sources.tables import read_table


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def require_model(spark: SparkSession, data_dir: str) -> LinearModel:
    model = newest_committed(model_versions(spark, data_dir))
    if model is None:
        raise LookupError("no committed model version to score with")
    return model


def usable_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with every measurement present, not NaN, and a 0/1 label."""
    stored = read_table(spark, data_dir, "stored_readings")
    return stored.where(is_valid_reading() & is_labeled())


def model_load_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version scoring must use: the newest committed one, coefficients
    bound to measurements by name. No row when nothing is committed."""
    mv = model_versions(spark, data_dir).where(F.col("committed"))
    newest = mv.orderBy(F.col("version").desc()).limit(1)
    coefs = F.map_from_arrays("feature_names", "coefficients")
    return newest.select(
        "version",
        "saved_at",
        *[F.coalesce(F.element_at(coefs, F.lit(m)), F.lit(0.0)).alias(f"coef_{m}") for m in MEASUREMENTS],
        "intercept",
        "threshold",
    )


def score_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of every usable stored reading under the
    newest committed model."""
    model = require_model(spark, data_dir)
    return score(usable_stored(spark, data_dir), model, keep=["id"])


def _per_version_predictions(df: DataFrame, models: list[LinearModel]) -> dict[int, F.Column]:
    out_cols = {}
    for m in models:
        out_cols[m.version] = prediction_of(probability_of(m.margin()), m.threshold)
    return out_cols


def confusion_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy of every committed version on stored readings.

    All versions are evaluated in one pass: each contributes four conditional
    counts to a single aggregation, so rows are never copied per version.
    """
    models = all_committed(model_versions(spark, data_dir))
    rows = usable_stored(spark, data_dir)
    if not models:
        return spark.createDataFrame([], "version bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
                                         "accuracy double, accuracy_pct double")
    preds = _per_version_predictions(rows, models)
    aggs = []
    for v, pred in preds.items():
        aggs += [c.alias(f"v{v}_{name}") for name, c in confusion_columns(pred, F.col(LABEL)).items()]
    wide = rows.agg(*aggs)
    per_version = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(v).cast("bigint").alias("version"),
                    *[F.col(f"v{v}_{k}").cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")],
                )
                for v in preds
            ]
        )
    )
    long = wide.select(per_version.alias("_v")).select("_v.*")
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    acc = F.try_divide(F.col("tn") + F.col("tp"), total)
    return long.select("version", "tn", "fp", "fn", "tp", acc.alias("accuracy"),
                       F.round(acc * 100, 6).alias("accuracy_pct"))


def roc_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each committed version's probabilities, and
    the hard-prediction variant ``(TPR + TNR) / 2``; null when a class is absent."""
    models = all_committed(model_versions(spark, data_dir))
    rows = usable_stored(spark, data_dir)
    if not models:
        return spark.createDataFrame([], "version bigint, auc double, auc_hard double")
    scored = rows.select(
        F.col(LABEL).alias("label"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m.version).cast("bigint").alias("version"),
                        probability_of(m.margin()).alias("p"),
                    )
                    for m in models
                ]
            )
        ).alias("_s"),
    ).select("_s.version", "_s.p", "label")
    soft = auc_by_group(scored, ["version"], "p", "label")
    # Of 0/1 predictions the area is the mean of both classes' hit rates.
    hits = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")) + F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    hard = confusion_by_version(spark, data_dir).select("version", (hits / 2).alias("auc_hard"))
    return hard.join(soft, "version", "left").select("version", "auc", "auc_hard")


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the newest committed model's accuracy on labeled training
    messages (retried copies included), to spot drift."""
    model = require_model(spark, data_dir)
    recs = training_readings_with_time(spark, data_dir)
    used = recs.where(is_valid_reading() & is_labeled())
    pred = model.prediction()
    counts = confusion_columns(pred, F.col(LABEL))
    daily = used.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in counts.items()]
    )
    return daily.select(
        "day", "rows", *[F.col(k).cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")],
        ((F.col("tn") + F.col("tp")) / F.col("rows")).alias("accuracy"),
    )


def training_readings_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    from roomsense.plans.topics import train_records

    recs = train_records(spark, data_dir)
    return recs.select("partition", "offset", "timestamp", once(decode_reading("value", True)).alias("_r")).select(
        "partition", "offset", "timestamp", *reading_fields("_r", True)
    )


def sensor_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day, the share of live readings predicted occupied.

    Retried copies (same key, value and timestamp) count once; they are
    removed before decoding so the JSON is parsed once per distinct message.
    """
    model = require_model(spark, data_dir)
    recs = live_records(spark, data_dir).where(F.col("key").isNotNull()).dropDuplicates(["key", "value", "timestamp"])
    readings = decode_keyed(recs).where(is_valid_reading())
    daily = readings.groupBy("sensor_key", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(model.prediction()).alias("occupied")
    )
    return daily.select(
        "sensor_key", "day", "readings", F.col("occupied").cast("bigint").alias("occupied"),
        (F.col("occupied") / F.col("readings")).alias("share"),
    )


@F.pandas_udf(T.StringType())
def normalise_room(rooms: pd.Series) -> pd.Series:
    """Room text in Unicode NFC, trimmed, inner blank runs made one space, lower case."""
    return rooms.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()
    )


def room_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and UTC hour, whether any of the room's sensors predicted it occupied.

    Room names are normalised once per sensor on the sensor table (a small
    dimension), then joined to the messages by exact key.
    """
    model = require_model(spark, data_dir)
    sensors = read_table(spark, data_dir, "sensors").where(F.col("room").isNotNull()).select(
        "sensor_key", "building", normalise_room("room").alias("room")
    )
    readings = decode_keyed(live_records(spark, data_dir)).where(is_valid_reading())
    scored = readings.select("sensor_key", "timestamp", model.prediction().alias("prediction"))
    joined = scored.join(sensors, "sensor_key")
    return joined.groupBy("building", "room", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("prediction").cast("int").alias("occupied")
    )


def history_fences_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences fitted once on history, applied to every live reading as a
    stateless filter (the same filter runs unchanged on a stream)."""
    fences = history_fences(history_rows(spark, data_dir))
    return out.apply_fences(live_readings(spark, data_dir), fences)


def clean_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live readings that pass history-fitted fences with the newest model."""
    model = require_model(spark, data_dir)
    fences = history_fences(history_rows(spark, data_dir))
    kept = out.apply_fences(live_readings(spark, data_dir).where(is_valid_reading()), fences)
    return kept.select("partition", "offset", model.probability().alias("probability"),
                       model.prediction().alias("prediction"))
