"""Watching live sensors: drift, silence, occupied periods, and how predictions
hold up against labels and newer models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.codec import decode_reading, is_valid_reading, key_text, once, parse_history_time, parse_label, reading_fields, utc_day
from roomsense.functions.scoring import all_committed
from roomsense.operators.messages import decode_keyed
from roomsense.operators.ordered import running_totals
from roomsense.operators.quantiles import to_long
from roomsense.operators.timeline import sessions, silences, with_latest
from roomsense.plans.history import history_rows
from roomsense.plans.scoring import model_versions, normalise_room, require_model
from roomsense.plans.topics import all_records, live_records
from roomsense.schema import LABEL, MEASUREMENTS
from roomsense.session import materialised
from roomsense.sources.tables import read_table


def live_label_match_job(spark: SparkSession, data_dir: str, seconds: int = 120) -> DataFrame:
    """Live predictions next to the label that history files later gave for the
    same sensor: the latest one that is at most ``seconds`` older."""
    model = require_model(spark, data_dir)
    readings = decode_keyed(live_records(spark, data_dir)).where(is_valid_reading())
    predicted = readings.select("partition", "offset", "sensor_key", "timestamp", model.prediction().alias("prediction"))
    lines = history_rows(spark, data_dir).select(
        F.col("sensor").alias("sensor_key"), parse_history_time("date").alias("timestamp"), parse_label(LABEL).alias("label")
    )
    labels = lines.dropna().groupBy("sensor_key", "timestamp").agg(F.max("label").alias("label"))
    matched = with_latest(predicted, labels, ["sensor_key"], "timestamp", seconds, "known")
    return matched.where("known is not null").select(
        "partition", "offset", "sensor_key", F.col("known.timestamp").alias("label_time"), "known.label", "prediction"
    )


def distribution_gap(baseline: DataFrame, values: DataFrame, group: str) -> DataFrame:
    """The largest difference between the cumulative distributions of each
    group's values and of the baseline, by ``column``: 0 if they are equal, 1 if
    they don't overlap, null without a baseline.

    Both have ``column`` and ``v``. The baseline is ranked once for all groups.
    Between two values of a group its distribution stays level, so the difference
    is largest at a value or just before one. The values are counted once and
    written, since ranking reads them several times.
    """
    counts = materialised(values.groupBy(group, "column", "v").agg(F.count("*").alias("n")), "value-counts")
    both = counts.select("column", "v", F.lit(0).alias("base")).unionByName(baseline.select("column", "v", F.lit(1).alias("base")))
    ranked = running_totals(both.groupBy("column", "v").agg(F.sum("base").alias("base")), ["column"], "v", ["base"])
    placed = running_totals(counts, [group, "column"], "v", ["n"]).join(ranked, ["column", "v"])

    def gap(own: Column, base: Column) -> Column:
        return F.abs(own / F.col("total_n") - F.try_divide(base, F.col("total_base")))

    at = gap(F.col("cum_n"), F.col("cum_base"))
    before = gap(F.col("cum_n") - F.col("n"), F.col("cum_base") - F.col("base"))
    return placed.groupBy(group, "column").agg(F.first("total_n").alias("rows"), F.max(F.greatest(at, before)).alias("gap"))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's live measurements have moved from the stored training
    readings, to decide on retraining."""
    stored = to_long(read_table(spark, data_dir, "stored_readings"), MEASUREMENTS)
    live = live_records(spark, data_dir).select(utc_day("timestamp").alias("day"), once(decode_reading()).alias("_r"))
    live = to_long(live.select("day", *reading_fields("_r")), MEASUREMENTS, ["day"])
    return distribution_gap(stored, live, "day").select("day", "column", F.col("rows").alias("live_rows"), F.col("gap").alias("drift"))


def room_occupancy_periods_job(spark: SparkSession, data_dir: str, seconds: int = 1800) -> DataFrame:
    """Periods in which each room was occupied: readings predicted occupied that
    follow each other by at most ``seconds``, from any of the room's sensors."""
    model = require_model(spark, data_dir)
    sensors = read_table(spark, data_dir, "sensors").where("room is not null").select(
        "sensor_key", "building", normalise_room("room").alias("room")
    )
    readings = decode_keyed(live_records(spark, data_dir)).where(is_valid_reading())
    occupied = readings.where(model.prediction() == 1).select("sensor_key", "timestamp").join(sensors, "sensor_key")
    return sessions(occupied, ["building", "room"], "timestamp", seconds).select(
        "building", "room", F.col("start").alias("period_start"), F.col("end").alias("period_end"), F.col("events").alias("readings")
    )


def sensor_silence_job(spark: SparkSession, data_dir: str, seconds: int = 12 * 3600) -> DataFrame:
    """Stretches of more than ``seconds`` in which an installed sensor sent
    nothing, between the first and last message of all."""
    messages = all_records(spark, data_dir).select(key_text("key").alias("sensor_key"), "timestamp")
    first, last = messages.agg(*(F.unix_micros(f("timestamp")) for f in (F.min, F.max))).first()
    watched = read_table(spark, data_dir, "sensors").select(
        "sensor_key",
        F.greatest("installed_at", F.timestamp_micros(F.lit(first))).alias("watch_from"),
        F.least("retired_at", F.timestamp_micros(F.lit(last))).alias("watch_until"),
    )
    hours = (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 3_600_000_000
    return silences(watched, messages, "sensor_key", "timestamp", seconds).withColumn("hours", hours)


def model_change_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past live readings that the newest model classifies differently from the
    model that was in force when they came."""
    models = all_committed(model_versions(spark, data_dir))
    if not models:
        raise LookupError("no committed model version to compare")
    finite = is_valid_reading()
    for m in MEASUREMENTS:
        finite = finite & (F.abs(m) < float("inf"))
    readings = live_records(spark, data_dir).select(
        "partition", "offset", key_text("key").alias("sensor_key"), "timestamp", once(decode_reading()).alias("_r")
    )
    readings = readings.select("partition", "offset", "sensor_key", "timestamp", *reading_fields("_r")).where(finite)

    # The largest version saved by then. There are few versions, so each is a case.
    def in_force(value) -> Column:
        return F.coalesce(*(F.when(F.col("timestamp") >= F.lit(m.saved_at), value(m)) for m in reversed(models)))

    compared = readings.select(
        "partition", "offset", "sensor_key", "timestamp",
        in_force(lambda m: F.lit(m.version).cast("bigint")).alias("version_then"),
        in_force(lambda m: m.prediction()).alias("prediction_then"),
        F.lit(models[-1].version).cast("bigint").alias("version_now"), models[-1].prediction().alias("prediction_now"),
    )
    return compared.where("prediction_then != prediction_now")
