"""Filters of fixed size that spare exchanges the rows no other side asks for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of a key filter, a power of two.
FILTER_BITS = 2**27


def key_filter(table: DataFrame) -> np.ndarray:
    """A bit for each place that a key of the table falls on. Its size is
    fixed; with very many keys it lets more others pass, but never stops one
    of the table."""
    place = F.shiftright(F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)), 6)
    bits = table.groupBy(place.alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63L as int)))").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (FILTER_BITS - 1)
    return (bits[place >> 6] >> (place & 63).view(np.uint64)) & np.uint64(1) != 0


def likely(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows whose ``key`` the table has, and a few others: a filter to put
    before a join with it."""
    places = key_filter(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(places, batch.column("key").to_numpy())))

    return rows.mapInArrow(run, rows.schema)
