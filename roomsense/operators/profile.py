"""Profiling: descriptive statistics, schema reports and previews.

Statistics are computed in one wide aggregation (five statistics for each
measurement, partial per task before the shuffle) and turned into one row per
column afterwards, so a profile is one pass over the data however many
columns it covers. Results are numbers, not the text that ``describe()``
returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAT_NAMES = ("count", "mean", "stddev", "min", "max")


def _usable(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def describe(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and column: count, mean, sample stddev, min, max.

    Only non-null, non-NaN values count. The standard deviation is null below
    two values; the other statistics are null when there are none. Every
    group present in ``df`` gets a row for every column. Adds ``_rows``, the
    group's row count, so callers can drop empty groups.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = _usable(c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.groupBy(*group_cols).agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__count").cast("bigint").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(*group_cols, "_rows", per_column.alias("_s")).select(
        *group_cols, "_rows", "_s.column", "_s.count", "_s.mean", "_s.stddev", "_s.min", "_s.max"
    )


def schema_rows(schema: T.StructType, columns: Sequence[str] | None = None) -> list[tuple]:
    """(position, name, type, nullable) for the named fields, in schema order."""
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    return [(i + 1, f.name, f.dataType.simpleString().upper(), f.nullable) for i, f in enumerate(fields)]


SCHEMA_REPORT_TYPE = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)
