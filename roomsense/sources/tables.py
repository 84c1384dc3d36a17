"""Named input tables stored as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.sources.topics import TopicSource


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def topic_source(data_dir: str) -> TopicSource:
    """The message records of a data folder, as a topic source.

    As a pattern, because a stream reads a single file only by a pattern.
    """
    return TopicSource(path=data_dir, file_glob="{topic_records.parquet}")
