"""Message topics: read, stream, decode and publish.

Two transports share one record shape (key, value, topic, partition, offset,
timestamp, timestampType):

* a Kafka broker list, through Spark's Kafka source and sink; and
* a folder of Parquet files holding records of that shape (a topic log),
  read with the file source in batch or as a stream.

Jobs take a :class:`TopicSource` or :class:`TopicTarget`, so the same plan runs
against either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.codec import decode_reading, key_text, reading_fields, once
from roomsense.schema import RECORD_SCHEMA
from roomsense.session import session_setting

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

#: Topics whose files a task keeps open together; it sorts by topic only beyond that.
OPEN_TOPICS = 8


@dataclass(frozen=True)
class TopicSource:
    """Where records come from: Kafka servers, or a folder of record files
    (``file_glob`` picks which files or folders in it belong to the topic log)."""

    path: str | None = None
    bootstrap_servers: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    file_glob: str | None = None

    def __post_init__(self):
        if (self.path is None) == (self.bootstrap_servers is None):
            raise ValueError("give exactly one of path or bootstrap_servers")

    @property
    def files(self) -> str:
        return f"{self.path.rstrip('/')}/{self.file_glob}" if self.file_glob else self.path


def _kafka_reader(reader, source: TopicSource, topics: list[str]):
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", source.bootstrap_servers)
        .option("subscribe", ",".join(topics))
        # Start from the earliest retained offset; offsets lost to retention
        # are skipped rather than failing the query.
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in source.kafka_options.items():
        r = r.option(k, v)
    return r


def read_records(spark: SparkSession, source: TopicSource, topics: list[str] | None = None) -> DataFrame:
    """All records of ``topics`` (every topic when None) as a batch DataFrame."""
    if source.bootstrap_servers:
        if not topics:
            raise ValueError("name the topics to read from Kafka")
        return _kafka_reader(spark.read, source, topics).load().select(*RECORD_COLUMNS)
    df = spark.read.schema(RECORD_SCHEMA).parquet(source.files)
    return df.where(F.col("topic").isin(topics)) if topics else df


def stream_records(
    spark: SparkSession,
    source: TopicSource,
    topics: list[str],
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Records of ``topics`` as a streaming DataFrame, from the earliest offset.

    ``max_per_trigger`` caps a micro-batch: offsets for Kafka, files for a
    record folder.
    """
    if source.bootstrap_servers:
        r = _kafka_reader(spark.readStream, source, topics)
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return r.load().select(*RECORD_COLUMNS)
    r = spark.readStream.schema(RECORD_SCHEMA)
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_per_trigger))
    return r.parquet(source.files).where(F.col("topic").isin(topics))


def decoded(records: DataFrame, with_label: bool = False, keep=("partition", "offset")) -> DataFrame:
    """One row per record: ``keep`` columns and the decoded measurements.

    Keeps every record: a payload that cannot be decoded gives nulls.
    """
    return records.select(*keep, once(decode_reading("value", with_label)).alias("_r")).select(
        *keep, *reading_fields("_r", with_label)
    )


def with_sensor_key(records: DataFrame) -> DataFrame:
    """Add ``sensor_key``: the message key as UTF-8 text."""
    return records.withColumn("sensor_key", key_text("key"))


@dataclass(frozen=True)
class TopicTarget:
    """Where published records go: Kafka servers, or a folder of record files."""

    path: str | None = None
    bootstrap_servers: str | None = None

    def __post_init__(self):
        if (self.path is None) == (self.bootstrap_servers is None):
            raise ValueError("give exactly one of path or bootstrap_servers")

    def as_source(self) -> TopicSource:
        return TopicSource(path=self.path, bootstrap_servers=self.bootstrap_servers)


def publish(messages: DataFrame, target: TopicTarget) -> None:
    """Write messages with columns key (binary or null), value (binary), topic.

    Kafka assigns partition, offset and timestamp. A record folder gets the
    same shape: the Spark partition becomes the topic partition, offsets count
    up within it, and the timestamp is the write time. Each message goes straight
    to its topic's file, so that no task has to hold and sort its messages.
    """
    if target.bootstrap_servers:
        (
            messages.select("key", "value", "topic")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .save()
        )
        return
    shaped = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    with session_setting(messages.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_TOPICS)):
        shaped.write.mode("append").partitionBy("topic").parquet(target.path)


def read_published(spark: SparkSession, target: TopicTarget, topics: list[str] | None = None) -> DataFrame:
    """Read back what :func:`publish` wrote to a record folder."""
    df = spark.read.parquet(target.path)
    df = df.select(*RECORD_COLUMNS)
    return df.where(F.col("topic").isin(topics)) if topics else df
