"""Running aggregates over sorted rows without a single-task window.

A window ordered over a whole group puts that group in one task; for a global
order, a topic partition, or one hot sensor holding a third of the rows, that
is one task for a large share of the table. Instead, each group's rows are cut
into ranges of the order column at approximate quantiles. Every range runs its
own window in parallel, and the aggregate of all earlier ranges is carried in
through a join with a small table of range aggregates (groups x ranges rows).

Supported aggregates are ``sum`` and ``max``, either inclusive of the current
row or over strictly earlier rows only. For inclusive sums the caller should
aggregate first so that each (group, order value) appears once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per group, or as many as the session has shuffle partitions.
LEAST_RANGES = 64
_SKETCH_ACCURACY = 10000


def _agg(kind: str, c: str | Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.greatest(carried, local)


def smaller_bounds(bounds: Column, value: Column, most: int) -> Column:
    """How many of at most ``most`` ascending bounds are smaller than the value,
    by halving: each row is compared with few of them."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(bounds, n + step - 1) < value, n + step).otherwise(n))
    return F.when(bounds.isNotNull(), count)


def _with_ranges(df: DataFrame, group_cols: list[str], order_col: str, ranges: int | None) -> DataFrame:
    """Add ``_range``: the index of the order-value range a row falls in."""
    ranges = ranges or max(LEAST_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    sketch = F.percentile_approx(F.col(order_col), probs, _SKETCH_ACCURACY)
    if group_cols:
        bounds = df.groupBy(*group_cols).agg(sketch.alias("_bounds"))
        x = df.join(bounds, on=group_cols, how="inner")
    else:
        # A single group: its few cut points are read to the driver and inlined.
        row = df.agg(sketch.alias("b")).collect()[0]
        cuts = sorted(set(row["b"] or []))
        arr = F.array(*[F.lit(v) for v in cuts]) if cuts else F.array().cast("array<double>")
        x = df.withColumn("_bounds", arr)
    return x.withColumn("_range", smaller_bounds(F.col("_bounds"), F.col(order_col), ranges)).drop("_bounds")


def running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    specs: Sequence[tuple[str, str, str]],
    inclusive: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Add running aggregates to ``df``.

    ``specs`` holds ``(output, kind, input)`` triples, ``kind`` being ``sum``
    or ``max``. Rows are ordered by ``order_cols`` within ``group_cols``; the
    first order column decides the ranges, so rows equal in it share a range.
    Also adds ``total_<output>``, the aggregate over the whole group.
    """
    g = list(group_cols)
    order = list(order_cols)
    x = _with_ranges(df, g, order[0], ranges)

    frame_end = Window.currentRow if inclusive else -1
    in_range = Window.partitionBy(*g, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    totals = x.groupBy(*g, "_range").agg(*[_agg(kind, src).alias(f"_r_{out}") for out, kind, src in specs])
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    carried = totals.select(
        *g,
        "_range",
        *[_agg(kind, f"_r_{out}").over(before).alias(f"_c_{out}") for out, kind, _ in specs],
        *[_agg(kind, f"_r_{out}").over(whole).alias(f"total_{out}") for out, kind, _ in specs],
    )
    out_df = x.join(carried, on=g + ["_range"], how="inner")
    for out, kind, src in specs:
        out_df = out_df.withColumn(out, _combine(kind, F.col(f"_c_{out}"), _agg(kind, src).over(in_range)))
    return out_df.drop("_range", *[f"_c_{out}" for out, _, _ in specs])


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum) and ``total_<c>`` for each ``c``."""
    return running(df, group_cols, [order_col], [(f"cum_{c}", "sum", c) for c in sum_cols], True, ranges).select(
        *df.columns,
        *[F.col(f"cum_{c}") for c in sum_cols],
        *[F.col(f"total_cum_{c}").alias(f"total_{c}") for c in sum_cols],
    )
