"""Matching, gaps and sessions along time, for groups of any size.

A sensor or room may have a large share of all rows. So no window here spans a
group's rows: time is cut into slots as long as the limit asked for, and rows are
first matched or summed up within their slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def slot(time: str | Column, seconds: int) -> Column:
    """Which stretch of ``seconds`` a time falls in."""
    return F.floor(F.unix_micros(time) / (seconds * MICROS_PER_SECOND))


def with_latest(events: DataFrame, facts: DataFrame, keys: Sequence[str], time: str, seconds: int, name: str) -> DataFrame:
    """Adds to each event the latest fact of its key that is neither later than
    the event nor more than ``seconds`` older, as a struct ``name``; null if
    there is none.

    Both sides have the ``keys`` and ``time``; a null key matches nothing. Of
    several facts of one key and time, which one counts is open. A fact can only
    match events of its own slot and the next, so it is sorted into both, and
    one pass in time order carries it forward.
    """
    payload = [c for c in facts.columns if c not in keys]
    known = facts.select(
        *keys, F.col(time).alias("_time"), F.struct(*payload).alias("_fact"), F.lit(None).cast(events.schema).alias("_event"),
        F.explode(F.array(slot(time, seconds), slot(time, seconds) + 1)).alias("_slot"),
    )
    asked = events.select(
        *keys, F.col(time).alias("_time"), F.lit(None).cast(facts.select(*payload).schema).alias("_fact"),
        F.struct(*events.columns).alias("_event"), slot(time, seconds).alias("_slot"),
    )
    # Facts come before events of the same time: false sorts first.
    in_order = Window.partitionBy(*keys, "_slot").orderBy("_time", "_is_event")
    merged = known.unionByName(asked).withColumn("_is_event", F.col("_event").isNotNull())
    latest = merged.withColumn("_latest", F.last("_fact", ignorenulls=True).over(in_order)).where("_is_event")
    age = F.unix_micros("_time") - F.unix_micros(F.col("_latest")[time])
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    fits = has_key & (age <= seconds * MICROS_PER_SECOND)
    return latest.select("_event.*", F.when(fits, F.col("_latest")).alias(name))


def sessions(events: DataFrame, keys: Sequence[str], time: str, seconds: int) -> DataFrame:
    """Runs of events in which each follows the one before it by at most
    ``seconds``: ``keys``, ``start``, ``end`` and the number of ``events``.

    Events of one slot are never further apart than that, so each slot is summed
    up first and only the slots are put in order. Nulls in keys form a group.
    """
    slots = events.groupBy(*keys, slot(time, seconds).alias("_slot")).agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.count("*").alias("events")
    )
    in_order = Window.partitionBy(*keys).orderBy("_slot")
    gap = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    begins = F.coalesce(gap > seconds * MICROS_PER_SECOND, F.lit(True)).cast("int")
    numbered = slots.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")
    ).drop("_session")


def silences(watched: DataFrame, events: DataFrame, key: str, time: str, seconds: int) -> DataFrame:
    """Stretches longer than ``seconds`` in which a watched key had no event:
    ``key``, ``silent_from`` and ``silent_until``.

    ``watched`` has one row for each key with ``watch_from`` and ``watch_until``;
    events outside this time don't count, and its ends bound the first and last
    stretch.
    """
    heard = events.select(key, time).join(watched, key).where(F.col(time).between(F.col("watch_from"), F.col("watch_until")))
    heard = heard.groupBy(key, slot(time, seconds).alias("_slot")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    ends = watched.where("watch_from <= watch_until").select(
        key, F.explode(F.array("watch_from", "watch_until")).alias("first")
    ).withColumn("last", F.col("first"))
    in_order = Window.partitionBy(key).orderBy("first", "last")
    pauses = heard.drop("_slot").unionByName(ends).withColumn("silent_from", F.lag("last").over(in_order))
    long = F.unix_micros("first") - F.unix_micros("silent_from") > seconds * MICROS_PER_SECOND
    return pauses.where(long).select(key, "silent_from", F.col("first").alias("silent_until"))
