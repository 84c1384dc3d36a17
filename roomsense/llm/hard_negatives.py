"""Hard negatives: rows of another label that score almost like a positive.

Scores are exact inner products of whole numbers, though all multiplications
run in single precision. The matrices are taken modulo a few small primes, for
which every sum of products stays below 2**24; the Chinese remainder theorem
then gives the signed score. An anchor's positives are the best rows of its own
label, and each positive opens a window of scores in which negatives count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import written
from roomsense.llm.vector_search import padded, whole_numbers
from roomsense.sources.tables import read_table

#: Rows and anchors that one task compares, and anchors scored at once.
GROUP_ROWS, GROUP_ANCHORS, TILE = 16_384, 65_536, 256
EXACT = 2**24  # whole numbers up to this are exact in single precision
NONE = np.iinfo(np.int64).min


def choose_primes(width: int, largest: int) -> list[int]:
    """Primes for vectors of ``width`` components whose scores lie between
    ``-largest`` and ``largest``."""
    candidate, chosen = 2 * isqrt((EXACT - 1) // width) + 1, []
    while prod(chosen) <= 2 * largest:
        if candidate < 3 or prod(chosen) * candidate >= 2**62:
            raise ValueError(f"scores up to {largest} of {width} components are too large")
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            chosen.append(candidate)
        candidate -= 1
    return chosen


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, with remainders centred on zero."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of both sides, as whole numbers. One prime
    after the other adds its digit of the mixed-radix result."""
    total, radix = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes, strict=True):
        rest = (a @ b.T).astype(np.int64) - total
        total += rest % p * pow(radix, -1, p) % p * radix
        radix *= p
    return np.where(total > radix // 2, total - radix, total)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest allowed scores, ties to the
    first columns."""
    width = scores.shape[1]
    order = np.where(allowed, scores * width + np.arange(width)[::-1], NONE)
    at = np.argpartition(order, width - k, axis=1)[:, width - k :] if k < width else np.broadcast_to(np.arange(width), order.shape)
    row = np.repeat(np.arange(len(scores)), at.shape[1])
    found = order[row, at.ravel()] != NONE
    return row[found], at.ravel()[found]


def compared(anchors: DataFrame, rows: DataFrame, primes: list[int], width: int, pick: Callable, schema: str) -> DataFrame:
    """``pick`` applied to the scores of all anchors against all rows, in
    groups of bounded size."""

    def dealt(df: DataFrame, own: str, size: int, other: str, others: int) -> DataFrame:
        group = F.pmod(F.xxhash64("vec_id", F.lit(size)), F.lit(size)).cast("int")
        return df.withColumn(own, group).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame(columns=names), *tiles(left, right)])[names]

    def tiles(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
        right = right.sort_values("vec_id")
        r = residues(padded(list(right["v"]), width, np.int64), primes)
        for start in range(0, len(left) if len(right) else 0, TILE):
            some = left.iloc[start : start + TILE]
            scores = exact_scores(residues(padded(list(some["v"]), width, np.int64), primes), r, primes)
            yield from pick(some, right, scores)

    names = [field.split()[0] for field in schema.split(", ")]
    anchor_groups, row_groups = -(-anchors.count() // GROUP_ANCHORS) or 1, -(-rows.count() // GROUP_ROWS) or 1
    left = dealt(anchors, "a", anchor_groups, "r", row_groups).groupBy("a", "r")
    right = dealt(rows, "r", row_groups, "a", anchor_groups).groupBy("a", "r")
    return left.cogroup(right).applyInPandas(run, schema)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label,
    the best ``negatives`` of another label whose score lies between ``low``
    and ``high`` hundredths of the positive's.

    ``vectors`` has vec_id, label and v, an array of whole numbers; ``anchors``
    selects rows of it. Ties go to the smaller vec_id. Rows with a null take no
    part, and shorter vectors count as followed by zeros. Of several rows with
    one vec_id, that with the smallest label and vector counts.
    """
    usable = vectors.where("vec_id is not null and label is not null and v is not null")
    single = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "v")).alias("row"))
    table = written(single.select("vec_id", "row.label", "row.v"), "labelled-vectors")
    square = F.aggregate("v", F.lit(0).cast("double"), lambda total, x: total + x.cast("double") * x)
    width, largest = table.agg(F.max(F.size("v")), F.max(square)).first()
    width = max(width or 1, 1)
    primes = choose_primes(width, int((largest or 0) * (1 + 1e-9)) + 1)

    def own_label(some: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        allowed = (some["label"].to_numpy()[:, None] == labels) & (some["vec_id"].to_numpy()[:, None] != ids)
        row, column = best(scores, allowed, positives)
        yield pd.DataFrame(
            {"vec_id": some["vec_id"].to_numpy()[row], "positive_id": ids[column], "positive_score": scores[row, column]}
        )

    asked = table.where(anchors)
    found = compared(asked, table, primes, width, own_label, "vec_id long, positive_id long, positive_score long")
    by_score = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    first = found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    windows = first.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))
    windows = asked.join(windows, "vec_id").select(
        "vec_id", "label", "v", F.col("p.positive_id").alias("positive_id"), F.col("p.positive_score").alias("positive_score")
    )

    def other_labels(some: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, other = rows["vec_id"].to_numpy(), some["label"].to_numpy()[:, None] != rows["label"].to_numpy()
        for place in range(positives):
            has = np.flatnonzero(some["positive_id"].map(len).to_numpy() > place)
            positive, limit = (np.array([x[place] for x in some[c].iloc[has]], np.int64) for c in ("positive_id", "positive_score"))
            s, limit = scores[has], limit[:, None]
            row, column = best(s, other[has] & (low * limit <= 100 * s) & (100 * s <= high * limit), negatives)
            yield pd.DataFrame(
                {
                    "anchor_id": some["vec_id"].to_numpy()[has[row]],
                    "positive_id": positive[row],
                    "negative_id": ids[column],
                    "positive_score": limit[row, 0],
                    "negative_score": s[row, column],
                }
            )

    result = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = compared(written(windows, "positive-windows"), table, primes, width, other_labels, result)
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every 50th
    embedding. Every seventh label is moved on by one first, which stands for
    labels that changed after the vectors were made."""
    table = read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        whole_numbers(F.col("embedding")).alias("v"),
    )
    return mine(table, F.col("vec_id") % 50 == 0)
