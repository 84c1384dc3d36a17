"""What the training-data operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.session import new_run_dir

#: Blanks between words: the space and the five controls from tab to return.
BLANKS = "\\x20\\x09-\\x0D"
#: Bytes that a task holds back before it writes them out as a row group.
ROW_GROUP = 2**24
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written as Parquet to the shared folder and read again, so
    that later steps neither repeat the work nor depend on lost executors."""
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    small = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.filter(F.split(small, f"[{BLANKS}]+"), lambda w: w != "")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
