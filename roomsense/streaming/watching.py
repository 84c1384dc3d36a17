"""Streams that watch the live topic: outlier fences over everything received so
far, and alerts on sensors that fall silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roomsense.functions.codec import key_text
from roomsense.operators import outliers as out
from roomsense.operators.quantiles import to_long
from roomsense.schema import CLEANED_MEASUREMENTS, LIVE_TOPIC, MEASUREMENTS, TRAIN_TOPIC
from roomsense.session import new_run_dir
from roomsense.sources.tables import topic_source
from roomsense.sources.topics import TopicSource, stream_records
from roomsense.streaming.jobs import StreamRun, decoded_live, read_sink, run_batches, write_batch

# ------------------------------------------------------------ running fences

#: Size of a quantile sketch. Its ranks are off by about a quarter of a percent.
SKETCH_SIZE = 2000
SKETCH_SCHEMA = "column string, n bigint, sketch binary"


def sketched_fences(sketches: DataFrame) -> DataFrame:
    """Quartiles and fences of the cleaned measurements, one row each."""
    names = sketches.sparkSession.createDataFrame([(c,) for c in CLEANED_MEASUREMENTS], "column string")
    quartile = {q: F.kll_sketch_get_quantile_float("sketch", F.lit(p)).cast("double").alias(q) for q, p in (("q1", 0.25), ("q3", 0.75))}
    known = sketches.select("column", "n", *quartile.values())
    return out.with_fences(names.join(known, "column", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint"))))


def running_fences(
    spark: SparkSession, source: TopicSource, run: StreamRun, trigger: dict | None = None, max_per_trigger: int | None = None
) -> DataFrame:
    """Removes live readings outside the fences of all values so far, their own
    batch included, and returns the fences after the last batch.

    What is known of earlier batches is one quantile sketch for each measurement.
    A batch merges its own into those of the batch before it and writes them
    under its own number, so a repeated batch starts from the same sketches and
    replaces its own output.
    """
    readings = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger)).drop("key", "value")
    sketches, schema = run.sink("sketches"), spark.createDataFrame([], SKETCH_SCHEMA).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            own = to_long(batch, CLEANED_MEASUREMENTS).groupBy("column").agg(
                F.count("*").alias("n"), F.kll_sketch_agg_float("v", SKETCH_SIZE).alias("sketch")
            )
            if batch_id:
                own = own.unionByName(read_sink(spark, f"{sketches}/batch_id={batch_id - 1}", schema))
            merged = own.groupBy("column").agg(F.sum("n").alias("n"), F.kll_merge_agg_float("sketch").alias("sketch"))
            write_batch(merged.coalesce(1), sketches, batch_id)
            kept = batch
            for r in sketched_fences(read_sink(spark, f"{sketches}/batch_id={batch_id}", schema)).collect():
                kept = kept.where(out.Fence(r["column"], r["n"], r["q1"], r["q3"]).keeps())
            write_batch(kept.select("partition", "offset", "sensor_key", "timestamp", *MEASUREMENTS), run.sink("clean"), batch_id)
        finally:
            batch.unpersist()

    run_batches(readings, handle, run.checkpoint("running-fences"), trigger)
    known = read_sink(spark, sketches, spark.createDataFrame([], f"{SKETCH_SCHEMA}, batch_id bigint").schema)
    last = known.agg(F.max("batch_id")).first()[0]
    return sketched_fences(known.where(F.col("batch_id") == (-1 if last is None else last)))


def stream_running_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier fences of the live topic after cleaning it as a stream."""
    return running_fences(spark, topic_source(data_dir), StreamRun(new_run_dir(spark, "running-fences")))


# ------------------------------------------------------------ silent sensors

SILENCE_SCHEMA = "sensor_key string, silent_from timestamp"


def silence_alerts(
    spark: SparkSession, source: TopicSource, run: StreamRun, seconds: int = 12 * 3600, lateness: str = "10 minutes",
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """One alert for each sensor that sent nothing for more than ``seconds``, on
    either topic.

    The alert needs no further message from that sensor: it comes once the
    messages of others show that the time has passed, by event time. Messages
    may come late by ``lateness``; later ones are ignored. State is one time for
    each sensor. A late message does not take an alert back.
    """
    records = stream_records(spark, source, [LIVE_TOPIC, TRAIN_TOPIC], max_per_trigger)
    heard = records.select(key_text("key").alias("sensor_key"), "timestamp").where("sensor_key is not null")
    # Times as numbers, so that no time zone enters the state.
    heard = heard.withWatermark("timestamp", lateness).withColumn("micros", F.unix_micros("timestamp"))

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        silent = []
        if state.hasTimedOut:
            silent.append(state.get[0])
            state.update((state.get[0], True))
        else:
            last, alerted = state.get if state.exists else (None, False)
            for micros in sorted(m for batch in batches for m in batch["micros"]):
                if last is not None and micros - last > seconds * 1_000_000 and not alerted:
                    silent.append(last)
                if last is None or micros > last:
                    last, alerted = micros, False
            due = last // 1000 + seconds * 1000 + 1
            if not alerted and due <= state.getCurrentWatermarkMs():
                silent.append(last)
                alerted = True
            state.update((last, alerted))
            if not alerted:
                state.setTimeoutTimestamp(due)
        yield pd.DataFrame({"sensor_key": key[0], "micros": pd.Series(silent, dtype="int64")})

    alerts = heard.groupBy("sensor_key").applyInPandasWithState(
        watch, "sensor_key string, micros long", "last long, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout
    ).select("sensor_key", F.timestamp_micros("micros").alias("silent_from"))
    run_batches(alerts, lambda batch, batch_id: write_batch(batch, run.sink("silent"), batch_id), run.checkpoint("silence"), trigger)
    return read_sink(spark, run.sink("silent"), spark.createDataFrame([], SILENCE_SCHEMA).schema)
