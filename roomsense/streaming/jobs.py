"""Structured Streaming jobs over the message topics and landed history files.

Conventions shared by every job here:

* Each query has its own checkpoint folder, so a restart resumes from the
  committed offsets (or files) and neither loses nor repeats input.
* Outputs are written per micro-batch into ``<sink>/batch_id=<id>`` with
  overwrite, so a batch replayed after a failure replaces its own output
  instead of adding to it: exactly-once results over at-least-once execution.
* ``trigger`` defaults to ``availableNow``: drain what is there, then stop;
  pass ``{"processingTime": "2 seconds"}`` to run continuously at an interval.
* Micro-batch size is capped with ``max_per_trigger`` (offsets for Kafka,
  files for a record folder) so state and per-batch work stay bounded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.codec import decode_reading, is_labeled, is_valid_reading, key_text, once, reading_fields
from roomsense.functions.scoring import LinearModel, newest_committed
from roomsense.operators import outliers as out
from roomsense.operators.history import typed, with_event_time
from roomsense.operators.metrics import auc_by_group, auc_hard, confusion
from roomsense.operators.registry import ModelRegistry
from roomsense.operators.store import hash_split
from roomsense.schema import LABEL, LIVE_TOPIC, MEASUREMENTS, TRAIN_TOPIC
from roomsense.session import new_run_dir
from roomsense.sources.history_files import bind_by_header, csv_records, text_lines
from roomsense.sources.tables import read_table, topic_source
from roomsense.sources.topics import TopicSource, stream_records

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}


@dataclass
class StreamRun:
    """Folders of one run of a streaming job."""

    root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
):
    """Run ``handler`` on every micro-batch of ``stream`` and wait until the
    trigger completes (``availableNow``) or the query stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replay replaces the batch's own output."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Everything a job wrote to ``sink`` (empty with ``schema`` if nothing)."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*[f.name for f in schema.fields])
    except Exception as err:  # an empty sink has no files yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def decoded_live(records: DataFrame) -> DataFrame:
    """Live records with their sensor and the decoded measurements."""
    return records.select(
        "partition", "offset", key_text("key").alias("sensor_key"), "timestamp",
        once(decode_reading("value")).alias("_r"), "key", "value",
    ).select("partition", "offset", "sensor_key", "timestamp", *reading_fields("_r"), "key", "value")


# ------------------------------------------------------------ live scoring

PREDICTION_COLUMNS = (
    ["partition", "offset", "sensor_key", "timestamp", *MEASUREMENTS, "probability", "prediction", "model_version"]
)


class NewestModel:
    """The newest committed model, reloaded only when a newer one is committed."""

    def __init__(self, load_versions: Callable[[], DataFrame]):
        self._load_versions = load_versions
        self.current: LinearModel | None = None

    def refresh(self) -> LinearModel | None:
        versions = self._load_versions()
        newest = versions.where(F.col("committed")).agg(F.max("version").alias("v")).collect()[0]["v"]
        if newest is not None and (self.current is None or newest > self.current.version):
            self.current = newest_committed(versions)
            log.info("scoring with model version %d", self.current.version)
        return self.current


def score_batch(batch: DataFrame, model: LinearModel) -> tuple[DataFrame, DataFrame]:
    """(predictions, rejects) of one decoded batch."""
    valid = is_valid_reading()
    scored = batch.where(valid).select(
        "partition", "offset", "sensor_key", "timestamp", *MEASUREMENTS,
        model.probability().alias("probability"), model.prediction().alias("prediction"),
        F.lit(model.version).cast("bigint").alias("model_version"),
    )
    rejects = batch.where(~valid).select("partition", "offset", "key", "value", F.lit("invalid").alias("reason"))
    return scored, rejects


def with_rejected_bytes(batch: DataFrame) -> DataFrame:
    """The batch with raw keys and values of invalid readings only: they are most
    of a row, and nothing else needs them once a reading is decoded."""
    return batch.withColumns({c: F.when(~is_valid_reading(), F.col(c)) for c in ("key", "value")})


def live_scoring(
    spark: SparkSession,
    source: TopicSource,
    load_versions: Callable[[], DataFrame],
    run: StreamRun,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Score every live message with the newest committed model.

    Valid readings are scored and written to ``predictions``; invalid ones go
    to ``rejects`` with their raw bytes, unscored, and never stop the query.
    The model table is checked once per batch, and a model is loaded only
    when a newer committed version exists.
    """
    models = NewestModel(load_versions)
    stream = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        model = models.refresh()
        if model is None:
            raise LookupError("no committed model version to score with")
        batch = with_rejected_bytes(batch).persist()
        try:
            scored, rejects = score_batch(batch, model)
            write_batch(scored, run.sink("predictions"), batch_id)
            write_batch(rejects, run.sink("rejects"), batch_id)
        finally:
            batch.unpersist()

    run_batches(stream, handle, run.checkpoint("live-scoring"), trigger)
    return spark.read.parquet(run.sink("predictions")).select(*PREDICTION_COLUMNS)


def live_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live topic with the newest committed model; all predictions."""
    run = StreamRun(new_run_dir(spark, "live-scoring"))
    return live_scoring(spark, topic_source(data_dir), lambda: read_table(spark, data_dir, "model_versions"), run)


def model_hot_swap(
    spark: SparkSession,
    source: TopicSource,
    load_versions: Callable[[], DataFrame],
    run: StreamRun,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Score the live stream while versions keep being committed.

    Each micro-batch re-reads the committed versions and scores every message
    with the newest version committed at or before the message's timestamp,
    so a replayed topic switches models exactly where they appeared. The
    versions are a small registry, inlined as a CASE over saved_at.
    """
    stream = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = load_versions().where(F.col("committed")).orderBy(F.col("saved_at").desc()).collect()
        models = [LinearModel.from_row(r) for r in versions]
        valid = batch.where(is_valid_reading())
        version = F.lit(None).cast("bigint")
        prob = F.lit(None).cast("double")
        pred = F.lit(None).cast("int")
        for m in reversed(models):  # oldest first; later whens override
            active = F.col("timestamp") >= F.lit(m.saved_at)
            version = F.when(active, F.lit(m.version)).otherwise(version)
            prob = F.when(active, m.probability()).otherwise(prob)
            pred = F.when(active, m.prediction()).otherwise(pred)
        scored = valid.select(
            "partition", "offset", "sensor_key", "timestamp", *MEASUREMENTS,
            prob.alias("probability"), pred.alias("prediction"), version.cast("bigint").alias("model_version"),
        )
        write_batch(scored, run.sink("predictions"), batch_id)

    run_batches(stream, handle, run.checkpoint("hot-swap"), trigger)
    return spark.read.parquet(run.sink("predictions")).select(*PREDICTION_COLUMNS)


def model_hot_swap_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live scoring that switches to each model version as it is committed."""
    run = StreamRun(new_run_dir(spark, "hot-swap"))
    return model_hot_swap(spark, topic_source(data_dir), lambda: read_table(spark, data_dir, "model_versions"), run)


# ------------------------------------------------------------ monitoring


def stream_monitor(
    spark: SparkSession, source: TopicSource, run: StreamRun, echo_format: str = "parquet",
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """A running count of every live message (rewritten whole each batch) and
    an echo of each decoded row; two queries, each with its own checkpoint."""
    records = stream_records(spark, source, [LIVE_TOPIC], max_per_trigger)
    size = records.agg(F.count(F.lit(1)).alias("stream_size"))

    def write_size(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(run.sink("stream_size"))

    count_query = (
        size.writeStream.outputMode("complete").foreachBatch(write_size)
        .option("checkpointLocation", run.checkpoint("count")).trigger(**(trigger or AVAILABLE_NOW)).start()
    )
    echo = decoded_live(records).drop("key", "value")
    echo_writer = echo.writeStream.outputMode("append").option("checkpointLocation", run.checkpoint("echo"))
    if echo_format == "console":
        echo_query = echo_writer.format("console").trigger(**(trigger or AVAILABLE_NOW)).start()
    else:
        echo_query = echo_writer.format("parquet").option("path", run.sink("echo")).trigger(
            **(trigger or AVAILABLE_NOW)).start()
    count_query.awaitTermination()
    echo_query.awaitTermination()
    return spark.read.parquet(run.sink("stream_size")).select(F.col("stream_size").cast("bigint"))


def stream_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of all live messages, with every decoded row echoed."""
    return stream_monitor(spark, topic_source(data_dir), StreamRun(new_run_dir(spark, "monitor")))


def running_describe(
    spark: SparkSession, source: TopicSource, run: StreamRun, trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Running count, mean, sample stddev, min and max per live measurement.

    A streaming aggregation whose state is a fixed handful of numbers per
    measurement (count, mean, sum of squared deviations, min, max); the result
    is rewritten whole after each batch.
    """
    readings = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger))
    aggs = []
    for c in MEASUREMENTS:
        v = F.col(c).cast("double")
        v = F.when(v.isNotNull() & ~F.isnan(v), v)
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = readings.agg(*aggs)

    def write_stats(batch: DataFrame, batch_id: int) -> None:
        per_column = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").cast("bigint").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in MEASUREMENTS
        ]))
        batch.select(per_column.alias("s")).select("s.*").write.mode("overwrite").parquet(run.sink("describe"))

    q = (wide.writeStream.outputMode("complete").foreachBatch(write_stats)
         .option("checkpointLocation", run.checkpoint("describe")).trigger(**(trigger or AVAILABLE_NOW)).start())
    q.awaitTermination()
    return spark.read.parquet(run.sink("describe"))


def running_describe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics of each live measurement with bounded state."""
    return running_describe(spark, topic_source(data_dir), StreamRun(new_run_dir(spark, "describe")))


# ------------------------------------------------------------ cleaning


def stream_clean(
    spark: SparkSession, source: TopicSource, run: StreamRun, relative_error: float = 0.0,
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """Remove outliers from each live micro-batch with the sequential
    Temperature, Light, CO2 chain, fences computed within that batch."""
    readings = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger)).drop("key", "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            kept, steps = out.iqr_filter_chain(batch, relative_error=relative_error)
            write_batch(kept, run.sink("clean"), batch_id)
            for s in steps:
                log.info("batch %d, %s: %d in, %d dropped", batch_id, s.column, s.rows_in, s.dropped)
        finally:
            batch.unpersist()

    run_batches(readings, handle, run.checkpoint("clean"), trigger)
    return spark.read.parquet(run.sink("clean")).select("partition", "offset", *MEASUREMENTS)


def stream_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch outlier removal on the live topic."""
    return stream_clean(spark, topic_source(data_dir), StreamRun(new_run_dir(spark, "clean")))


def history_fences_stream(
    spark: SparkSession, source: TopicSource, fences: list[out.Fence], run: StreamRun,
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """Apply fences fitted once on history to every live reading: a stateless
    filter, written straight to a file sink."""
    readings = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger)).drop("key", "value")
    kept = out.apply_fences(readings, fences).select("partition", "offset", *MEASUREMENTS)
    q = (kept.writeStream.format("parquet").option("path", run.sink("kept"))
         .option("checkpointLocation", run.checkpoint("fences")).trigger(**(trigger or AVAILABLE_NOW)).start())
    q.awaitTermination()
    return spark.read.parquet(run.sink("kept"))


# ------------------------------------------------------------ change alerts

ALERT_SCHEMA = (
    "sensor_key string, partition int, offset bigint, timestamp timestamp, "
    "new_state int, previous_state int, previous_timestamp timestamp"
)
STATE_SCHEMA = "sensor_key string, partition int, offset bigint, timestamp timestamp, state int"
TURN_SCHEMA = f"{STATE_SCHEMA}, before struct<state: int, timestamp: timestamp>"
READING_ORDER = ("timestamp", "partition", "offset")


def day_turns(states: DataFrame) -> DataFrame:
    """Of each sensor and day, the first and last reading and every reading
    whose state differs from the one before it, which is ``before``."""
    day = Window.partitionBy("sensor_key", "day").orderBy(*READING_ORDER)
    placed = states.withColumns({
        "before": F.lag(F.struct("state", "timestamp")).over(day),
        "_last": F.lead(F.lit(True)).over(day).isNull(),
    })
    return placed.where(F.col("before").isNull() | F.col("_last") | (F.col("state") != F.col("before.state"))).drop("_last")


def current_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All alerts as they stand after the last batch. A day's first reading is
    compared with the sensor's last one of an earlier day."""
    turns = read_sink(spark, run.sink("turns"), _schema(spark, f"{TURN_SCHEMA}, batch_id bigint, day int"))
    newest = turns.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    earlier = F.lag(F.struct("state", "timestamp")).over(Window.partitionBy("sensor_key").orderBy(*READING_ORDER))
    rows = turns.join(newest, ["day", "batch_id"]).withColumn("before", F.coalesce("before", earlier))
    return rows.where(F.col("state") != F.col("before.state")).select(
        "sensor_key", "partition", "offset", "timestamp", F.col("state").alias("new_state"),
        F.col("before.state").alias("previous_state"), F.col("before.timestamp").alias("previous_timestamp"),
    )


def change_alerts(
    spark: SparkSession, source: TopicSource, model: LinearModel, run: StreamRun,
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """One alert whenever a sensor's predicted state differs from its previous
    reading's, in order of (timestamp, partition, offset).

    Predicted states are kept by day. Each batch works out anew the days that
    it brings readings for, so a late reading takes its place however late it
    comes, alerts that it makes wrong disappear, and a busy sensor is split
    into days. Other days are not read.
    """
    readings = decoded_live(stream_records(spark, source, [LIVE_TOPIC], max_per_trigger))
    day = F.coalesce(F.floor(F.unix_seconds("timestamp") / 86400), F.lit(0)).cast("int")
    scored = readings.where(F.col("sensor_key").isNotNull() & is_valid_reading()).select(
        "sensor_key", "partition", "offset", "timestamp", model.prediction().alias("state"), day.alias("day")
    )
    states = run.sink("states")

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = f"{states}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("day").parquet(added)
        days = [r["day"] for r in spark.read.schema(f"{STATE_SCHEMA}, day int").parquet(added).select("day").distinct().collect()]
        known = spark.read.schema(f"{STATE_SCHEMA}, batch_id bigint, day int").parquet(states)
        write_batch(day_turns(known.where(F.col("day").isin(days)).drop("batch_id")), run.sink("turns"), batch_id)

    run_batches(scored, handle, run.checkpoint("alerts"), trigger)
    return current_alerts(spark, run)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def change_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy state changes per sensor on the live topic, newest model."""
    model = newest_committed(read_table(spark, data_dir, "model_versions"))
    if model is None:
        raise LookupError("no committed model version to score with")
    return change_alerts(spark, topic_source(data_dir), model, StreamRun(new_run_dir(spark, "alerts")))


# ------------------------------------------------------------ training

RETRAIN_SCHEMA = (
    "batch_id bigint, labeled_rows bigint, train_rows bigint, test_rows bigint, "
    "auc double, auc_hard double, version bigint, skipped string"
)


def decoded_training(records: DataFrame) -> DataFrame:
    return records.select(
        "partition", "offset", "timestamp", once(decode_reading("value", True)).alias("_r")
    ).select("partition", "offset", "timestamp", *reading_fields("_r", True))


def retrain_batch(
    spark: SparkSession, labeled: DataFrame, batch_id: int, registry: ModelRegistry, run: StreamRun
) -> tuple:
    """Fit the logistic model on one batch's labeled rows (80/20 split by
    partition and offset), report auc and auc_hard, and save a new committed
    version unless the batch is empty or holds one class only.

    A batch processed again keeps the version it committed; a version left
    half-written by a crash stays uncommitted and a new one is saved."""
    from roomsense.operators import classifiers as clf
    from roomsense.plans.learning import logistic_info

    split = hash_split(labeled.where(is_valid_reading()), ["partition", "offset"], 0.8, clf.DEFAULT_SEED)
    counts = split.groupBy("split", LABEL).count().collect()
    n = sum(r["count"] for r in counts)
    if n == 0:
        return (batch_id, 0, 0, 0, None, None, None, "empty")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    train_classes = [r["count"] for r in counts if r["split"] == "train"]
    n_train = sum(train_classes)
    if len(train_classes) < 2:
        return (batch_id, n, n_train, n - n_train, None, None, None, "one class")
    model = clf.fit("LR", train)
    scored = clf.predictions(model, test, keep=[LABEL]).withColumnRenamed(LABEL, "label")
    c = confusion(scored).collect()[0]
    tn, fp, fn, tp = (int(c[k]) for k in ("tn", "fp", "fn", "tp"))
    auc_rows = auc_by_group(scored.withColumn("_g", F.lit(0)), ["_g"], "probability", "label").collect()
    soft = auc_rows[0]["auc"] if auc_rows else None
    hard = auc_hard(tn, fp, fn, tp)
    log.info("batch %d: auc %s, auc_hard %s", batch_id, soft, hard)
    saved_version = registry.saved_by(run.root, batch_id)
    if saved_version is None:
        info = logistic_info(model, n_train, {"auc": soft, "auc_hard": hard})
        saved_version = registry.save(model, info | {"run": run.root, "batch_id": batch_id}).version
    return (batch_id, n, n_train, tn + fp + fn + tp, soft, hard, saved_version, None)


def stream_retrain(
    spark: SparkSession, source: TopicSource, registry: ModelRegistry, run: StreamRun,
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """Refit the logistic model on each labeled training micro-batch and
    publish each good fit as a new version."""
    records = stream_records(spark, source, [TRAIN_TOPIC], max_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        labeled = decoded_training(batch).where(is_labeled()).persist()
        try:
            report = retrain_batch(spark, labeled, batch_id, registry, run)
        finally:
            labeled.unpersist()
        write_batch(spark.createDataFrame([report], RETRAIN_SCHEMA), run.sink("retrain"), batch_id)

    run_batches(records, handle, run.checkpoint("retrain"), trigger)
    return spark.read.parquet(run.sink("retrain"))


def stream_retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch retraining on the training topic; one report row per batch."""
    run = StreamRun(new_run_dir(spark, "retrain"))
    return stream_retrain(spark, topic_source(data_dir), ModelRegistry(spark, run.sink("models")), run)


def train_and_store(
    spark: SparkSession, source: TopicSource, table_name: str, registry: ModelRegistry, run: StreamRun,
    trigger: dict | None = None, max_per_trigger: int | None = None,
) -> DataFrame:
    """From the training topic, per batch: drop unlabeled rows, retrain and
    save a model (unless empty or one-class), and append every labeled
    reading to the stored table under new ids, exactly once.

    Ids are planned before writing: a batch's first id is recorded in
    ``<run>/plans/batch_id=<id>`` and reused when the batch is replayed, and
    rows whose id is already stored are skipped, so a restart between the
    append and the commit neither loses nor duplicates a row.
    """
    from roomsense.operators.store import max_id, number_rows

    records = stream_records(spark, source, [TRAIN_TOPIC], max_per_trigger)
    first = known = max_id(spark.table(table_name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal known
        # Micro-batches run in their own session; drop any cached file
        # listing of the table so earlier appends are seen.
        spark.catalog.refreshTable(table_name)
        labeled = decoded_training(batch).where(is_labeled()).persist()
        try:
            if labeled.isEmpty():
                return
            report = retrain_batch(spark, labeled, batch_id, registry, run)
            write_batch(spark.createDataFrame([report], RETRAIN_SCHEMA), run.sink("retrain"), batch_id)
            plan_path = f"{run.sink('plans')}/batch_id={batch_id}"
            try:
                start = spark.read.parquet(plan_path).collect()[0]["start"]
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                # Only files with ids above the largest known one are read.
                start = max(known, max_id(spark.table(table_name).where(F.col("id") > known)))
                spark.createDataFrame([(start,)], "start bigint").write.mode("overwrite").parquet(plan_path)
            known = max(known, start)
            numbered = number_rows(labeled, "partition", "offset", start).select(
                "id", *[F.col(c).cast("float").alias(c) for c in MEASUREMENTS], F.col(LABEL).cast("int")
            )
            stored_ids = spark.table(table_name).select("id").where(F.col("id") > start)
            if stored_ids.isEmpty():
                numbered.write.insertInto(table_name)
            else:
                # A replay after a partial append: stage the rows still
                # missing, so the insert does not read the table it writes.
                staging = f"{run.sink('staging')}/batch_id={batch_id}"
                numbered.join(stored_ids, "id", "left_anti").write.mode("overwrite").parquet(staging)
                spark.read.parquet(staging).write.insertInto(table_name)
        finally:
            labeled.unpersist()

    run_batches(records, handle, run.checkpoint("train-and-store"), trigger)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name).where(F.col("id") > first)


# ------------------------------------------------------------ history landing

LANDED_COLUMNS = ["file_name", "line_no", "sensor", "event_time", *MEASUREMENTS, LABEL]


def history_landing(
    spark: SparkSession, landing: str, run: StreamRun, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest history CSV files from a landing folder as a stream.

    Files are read as text lines (fixed handling, no schema inference), each
    file's own header binds fields by name, and lines are numbered within
    their file. Usable lines (five numeric measurements) become typed rows;
    the rest go to a quarantine with their text. A file delivered again comes
    in a folder ``delivery=<n>`` of its own; a line that an earlier delivery
    stored already is not written twice.
    """
    reader = spark.readStream.option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = text_lines(reader, landing)
    rows_sink = run.sink("rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = bind_by_header(csv_records(batch, landing))
        rows = rows.withColumn("file_name", F.regexp_replace("file_name", "^delivery=[^/]+/", ""))
        t = typed(with_event_time(rows), keep=("file_name", "line_no", "sensor", "event_time", "line"))
        usable = t.where("measurements_ok").dropDuplicates(["file_name", "line_no"]).select(*LANDED_COLUMNS)
        try:
            earlier = spark.read.parquet(rows_sink).where(F.col("batch_id") != batch_id).select("file_name", "line_no")
            usable = usable.join(earlier, ["file_name", "line_no"], "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        write_batch(usable, rows_sink, batch_id)
        write_batch(t.where(~F.col("measurements_ok")).select("file_name", "line_no", "line", "bad_cells"),
                    run.sink("quarantine"), batch_id)

    run_batches(lines, handle, run.checkpoint("landing"), trigger)
    return spark.read.parquet(rows_sink).select(*LANDED_COLUMNS)

