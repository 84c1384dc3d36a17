"""Jobs over the message topics: decoding, validation and message hygiene.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables
(``topic_records``, ``sensors``, ``stored_readings``, ...) as Parquet.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.codec import (
    decode_json,
    decode_reading,
    encode_json,
    envelope_reading,
    has_data,
    key_text,
    once,
    payload_text,
    reading_fields,
    to_utc_time,
)
from roomsense.operators import messages as msg
from roomsense.operators.profile import SCHEMA_REPORT_TYPE, preview, schema_rows
from roomsense.schema import ENVELOPE_SCHEMA, LABEL, LIVE_TOPIC, MEASUREMENTS, TRAIN_TOPIC
from roomsense.session import new_run_dir
from roomsense.sources.tables import read_table, topic_source
from roomsense.sources.topics import TopicTarget, decoded, publish, read_records, stream_records


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, topic_source(data_dir), [LIVE_TOPIC])


def train_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, topic_source(data_dir), [TRAIN_TOPIC])


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, topic_source(data_dir), [LIVE_TOPIC, TRAIN_TOPIC])


def live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live message decoded: partition, offset and the five measurements."""
    return decoded(live_records(spark, data_dir))


def training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training message decoded, with the integer label."""
    return decoded(train_records(spark, data_dir), with_label=True)


def valid_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = msg.split_valid(live_readings(spark, data_dir))
    return valid


def topic_source_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every live message from the earliest offset; no message is dropped."""
    return live_readings(spark, data_dir)


def training_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every training message with its label (a JSON integer only)."""
    return training_readings(spark, data_dir)


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode timestamped envelopes on both topics: inner reading and event time."""
    position = ["topic", "partition", "offset"]
    texts = all_records(spark, data_dir).select(*position, payload_text("value").alias("_text"))
    outer = texts.select(*position, "_text", once(decode_json(F.col("_text"), ENVELOPE_SCHEMA)).alias("_e"))
    envelopes = outer.where(has_data(F.col("_text"), F.col("_e")))
    return envelopes.select(
        *position, to_utc_time(F.col("_e.Timestamp")).alias("event_time"), once(envelope_reading(F.col("_text"), F.col("_e"))).alias("_r")
    ).select(*position, "event_time", *reading_fields("_r"))


def route_by_metric_rows(readings: DataFrame) -> DataFrame:
    """One row per reading and present measurement (NaN counts as present)."""
    per_metric = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in MEASUREMENTS])
    )
    return (
        readings.select("partition", "offset", per_metric.alias("_m"))
        .select("partition", "offset", "_m.metric", F.lower("_m.metric").alias("topic"), "_m.value")
        .where(F.col("value").isNotNull())
    )


def route_by_metric(spark: SparkSession, data_dir: str, target: TopicTarget | None = None) -> DataFrame:
    """Split each live reading into one message per measurement, sent to that
    measurement's own topic (its name in lower case)."""
    rows = route_by_metric_rows(live_readings(spark, data_dir))
    target = target or TopicTarget(path=new_run_dir(spark, "route-by-metric"))
    messages = rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_json(["partition", "offset", "metric", "value"]).alias("value"),
        "topic",
    )
    publish(messages, target)
    return rows


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, types and nullability of the decoded live stream's measurements."""
    stream = decoded(stream_records(spark, topic_source(data_dir), [LIVE_TOPIC]))
    return spark.createDataFrame(schema_rows(stream.schema, MEASUREMENTS), SCHEMA_REPORT_TYPE)


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid live readings by (partition, offset)."""
    return preview(valid_live_readings(spark, data_dir), n, ["partition", "offset"])


def assemble_features_split(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features, rejects): valid readings packed into a DOUBLE array in feature
    order, and the invalid readings, which are set aside instead of raising."""
    valid, rejects = msg.split_valid(readings)
    feats = valid.select(
        "partition", "offset", F.array(*[F.col(m).cast("double") for m in MEASUREMENTS]).alias("features")
    )
    return feats, rejects


def assemble_features(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Feature arrays of valid live readings. Invalid readings are written to
    ``rejects_path`` (by default a new folder) with their raw key and value."""
    raw = live_records(spark, data_dir).select("partition", "offset", "key", "value", once(decode_reading("value")).alias("_r"))
    feats, rejects = assemble_features_split(raw.select("partition", "offset", "key", "value", *reading_fields("_r")))
    rejects.select("partition", "offset", "key", "value").write.parquet(
        rejects_path or f"{new_run_dir(spark, 'feature-rejects')}/rows"
    )
    return feats


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every message that cannot be scored, raw bytes included, to a
    quarantine table with one reason; return topic, partition, offset, reason."""
    q = msg.quarantine_reasons(all_records(spark, data_dir), with_raw=True)
    out_path = out_path or new_run_dir(spark, "quarantine")
    q.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select("topic", "partition", "offset", "reason")


def dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse producer retries on both topics; one row per group of copies."""
    return msg.dedupe_retries(all_records(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages produced earlier than a message before them in their partition."""
    return msg.late_messages(all_records(spark, data_dir))


def unknown_or_retired_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages from missing, unknown, not yet installed or retired sensors."""
    return msg.unknown_or_retired_senders(all_records(spark, data_dir), read_table(spark, data_dir, "sensors"))


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training readings that carry a label; missing measurements stay."""
    return training_readings(spark, data_dir).where(F.col(LABEL).isNotNull())


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of each label value in ascending text order, with its rows.

    Ascending text order keeps 0 as 0 and 1 as 1; the default frequency order
    could swap them when occupied rooms are the majority.
    """
    labels = training_readings(spark, data_dir).where(F.col(LABEL).isNotNull())
    counts = labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    text = counts.withColumn("_label_text", F.col(LABEL).cast("string"))
    indexer = StringIndexer(inputCol="_label_text", outputCol="label_index", stringOrderType="alphabetAsc")
    model = indexer.fit(text)
    return model.transform(text).select(F.col(LABEL).alias("label"), "label_index", "rows")


def topic_publish(spark: SparkSession, data_dir: str, target: TopicTarget | None = None) -> DataFrame:
    """Replay stored readings to the training topic, one keyless JSON message
    per row; return each message's source id and its decoded values."""
    from roomsense.functions.codec import decode_reading

    stored = read_table(spark, data_dir, "stored_readings")
    messages = stored.select(
        "id",
        F.lit(None).cast("binary").alias("key"),
        encode_json(list(MEASUREMENTS) + [LABEL]).alias("value"),
        F.lit(TRAIN_TOPIC).alias("topic"),
    )
    target = target or TopicTarget(path=new_run_dir(spark, "topic-publish"))
    publish(messages.select("key", "value", "topic"), target)
    return messages.select("id", "topic", decode_reading("value", with_label=True).alias("_r")).select(
        "id", "topic", *reading_fields("_r", with_label=True)
    )


def sensor_keys(records: DataFrame) -> DataFrame:
    return records.select(key_text("key").alias("sensor_key"))
