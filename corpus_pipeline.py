"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept, written to and
read from Parquet, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm import line_dedup, packing, severity, similar_documents
from roomsense.llm.tables import vocabulary_file, written
from roomsense.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are toxic more likely than not."""
    model = severity.fit(docs, read_table(spark, data_dir, "labels"))
    return severity.grade(docs, model, *COLUMNS).where("toxic_chance < 0.5").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out lines that stand earlier already, and documents of which
    nothing is left then."""
    left = line_dedup.without_repeated_lines(docs.select(COLUMNS))
    left = left.where((F.col("removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    changed = F.when(F.col("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(COLUMNS)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones, that with the
    smallest doc_id."""
    groups = similar_documents.groups(docs)
    # Written first, so that its size is known: few ids are sent to the texts.
    others = written(groups.where("component_id != doc_id").select("doc_id").distinct(), "similar-ids")
    return docs.select(COLUMNS).join(others, "doc_id", "left_anti").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training windows; one row for each piece."""
    return packing.pack(docs, vocabulary_file(packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
