"""Packing of token streams into training windows with a controlled mixture.

Each source is a queue of tokens. Every window takes from each queue its share
of the window, and what rounding leaves owing is carried to the next window, so
after any number of windows a queue is within one token of its target. The
deficits follow from the window's number alone: a task that holds some of the
documents works out where its tokens fall without knowing any other task's.
Documents are cut at window edges, so only the last window has padding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm import word_pieces
from roomsense.llm.tables import vocabulary_file, written
from roomsense.sources.tables import read_table

WINDOW = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class Phase(NamedTuple):
    """Windows in a row for which the queues' weights stay the same."""

    first: int  # number of the first window
    tokens: int  # tokens dealt in this phase
    edges: list[int]  # running sums of the weights, from 0
    taken: list[int]  # tokens that each queue gave before


def plan_phases(totals: list[int], targets: list[int] | None, window: int = WINDOW) -> list[Phase]:
    """Deals out all tokens. Without targets the weights are the totals, and
    the queues run dry together. With targets, a phase lasts until a queue
    can't fill its share of a further window; that window takes what the queue
    has left, the others fill it up, and the next phase goes on without it.
    Queues without a weight wait for the others to run dry."""
    left, taken, first, phases = list(totals), [0] * len(totals), 0, []

    def add(weights: list[int], tokens: int) -> None:
        nonlocal first
        edges = [0]
        for weight in weights:
            edges.append(edges[-1] + weight)
        phases.append(Phase(first, tokens, edges, list(taken)))
        for q in range(len(left)):
            gone = tokens * edges[q + 1] // edges[-1] - tokens * edges[q] // edges[-1]
            taken[q] += gone
            left[q] -= gone
        first += -(-tokens // window)

    while sum(left):
        weights = [t if n else 0 for t, n in zip(targets or left, left, strict=True)]
        if not targets or not any(weights) or sum(left) <= window:
            add(left, sum(left))
            break
        whole = sum(weights)
        last = min(max(0, n - 1) * whole // (w * window) for n, w in zip(left, weights, strict=True) if w)
        if last:
            add(weights, last * window)
            continue
        share = [0] * len(left)
        while need := window - sum(share):
            open_ = [q for q in range(len(left)) if left[q] > share[q] and weights[q]]
            open_ = open_ or [q for q in range(len(left)) if left[q] > share[q]]
            total = sum(weights[q] or 1 for q in open_)
            for q in open_:
                more = max(1, need * (weights[q] or 1) // total)
                share[q] += min(more, left[q] - share[q], window - sum(share))
        add(share, window)
    return phases


def pieces(phases: list[Phase], queue: int, at: int, length: int, window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """(window, offset there, tokens) of a stretch of a queue's tokens."""
    number = bisect_right(phases, at, key=lambda p: p.taken[queue]) - 1
    while length:
        phase = phases[number]
        below, above, whole = phase.edges[queue], phase.edges[queue + 1], phase.edges[-1]
        given = lambda x: x * above // whole - x * below // whole
        place = at - phase.taken[queue]
        if place >= given(phase.tokens):
            number += 1
            continue
        k = min(place * whole // ((above - below) * window), (phase.tokens - 1) // window)
        while given(k * window) > place:
            k -= 1
        while (upto := given(min((k + 1) * window, phase.tokens))) <= place:
            k += 1
        start, end = k * window, min((k + 1) * window, phase.tokens)
        offset = end * below // whole - start * below // whole + place - given(start)
        n = min(length, upto - place)
        yield phase.first + k, offset, n
        at, length = at + n, length - n


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ids and end id, with its place: the task that encoded
    it, and the tokens of its source before it in that task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, before = word_pieces.tokenizer(vocabulary).encode, {}
        for batch in batches:
            ids = [np.append(encode(text or ""), np.uint32(END_ID)) for text in batch["text"]]
            sizes, places = [len(x) for x in ids], []
            for feed, size in zip(batch["feed"], sizes, strict=True):
                places.append(before.get(feed, 0))
                before[feed] = places[-1] + size
            yield batch[["doc_id", "feed", "task"]].assign(
                place=places, doc_tokens=sizes, ids=[x.astype("<u4").tobytes() for x in ids]
            )

    rows = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("feed"),
        F.spark_partition_id().alias("task"),
    )
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInPandas(
        run, f"doc_id {kind}, feed string, task int, place long, doc_tokens long, ids binary"
    )


def pack(
    docs: DataFrame,
    vocabulary: str,
    targets: Mapping[str, float] | None = None,
    window: int = WINDOW,
) -> DataFrame:
    """One row for each piece of a document: the ids, where they start in the
    document, and where they lie in which window.

    ``targets`` gives sources their shares of every window; the sources not
    named share the rest. Without it all windows have the mixture of the whole
    table. Sources too small for one token a window share a queue, so there
    are never more queues than a window has tokens. Null text counts as empty,
    null sources as one source; repeated rows are packed as often as they
    occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    table = written(encoded(docs, vocabulary), "packing")
    by_task = table.groupBy("feed", "task").agg(F.sum("doc_tokens").alias("n"))
    by_task = written(by_task, "packing-totals")
    by_feed = by_task.groupBy("feed").agg(F.sum("n").alias("n"))
    total = by_feed.agg(F.sum("n")).first()[0] or 0
    if targets:
        own = by_feed.where(F.col("feed").isin([f"={s}" for s in targets]))
    else:
        own = by_feed.where(F.col("n") * window >= total)
    named = [tuple(r) for r in own.orderBy("feed").collect()]  # at most one for each token of a window
    totals = [total - sum(n for _, n in named), *(n for _, n in named)]
    weights = None
    if targets:
        scale = 1 << 20
        shares = [round(scale * targets[feed[1:]]) for feed, _ in named]
        if any(0 < s * window < scale for s in shares) or sum(targets.values()) > 1 + 1e-9:
            raise ValueError("a target is 0 or at least one token a window, and all are 1 together at most")
        weights = [max(0, scale - round(scale * sum(targets.values()))), *shares]
    phases = plan_phases(totals, weights, window)

    queues = spark.createDataFrame(
        [(feed, i) for i, (feed, _) in enumerate(named, 1)], "feed string, queue int"
    )
    earlier = Window.partitionBy("queue").orderBy("feed", "task").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(
        by_task.join(F.broadcast(queues), "feed", "left")
        .withColumn("queue", F.coalesce("queue", F.lit(0)))
        .withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n"),
        "packing-starts",
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids, queue, at in zip(
                batch["doc_id"], batch["ids"], batch["queue"], batch["first"] + batch["place"], strict=True
            ):
                size, start = len(ids) // 4, 0
                for number, offset, n in pieces(phases, queue, int(at), size, window):
                    rows.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], size, number, offset))
                    start += n
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pd.DataFrame(rows, columns=names)

    kind = dict(docs.dtypes)["doc_id"]
    return table.join(starts, ["feed", "task"]).mapInPandas(cut, PIECES.replace("doc_id long", f"doc_id {kind}"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows that each have the table's mixture of
    sources; a checksum stands for each piece's ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack(docs, vocabulary_file(VOCABULARY)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
