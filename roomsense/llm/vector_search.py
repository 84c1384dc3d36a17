"""Exact search for the vectors with the largest inner products.

A few vectors serve as pivots, and every vector's distances to them are
computed once. By the triangle inequality they bound from below how far a
candidate is from a query, and so from above their inner product. Candidates
that lie close together are bounded as one block; blocks are evaluated in the
order of their bounds until none left can hold a better score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import written
from roomsense.sources.tables import read_table

PIVOTS = 16
PIVOT_SAMPLE = 1024
BLOCK_ROWS = 64
#: Rows of either side that one task compares.
GROUP_ROWS = 8192
SCALE = 256


def whole_numbers(embedding: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null unless all are finite."""
    usable = embedding.isNotNull() & ~F.exists(
        embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def choose_pivots(vectors: DataFrame, width: int, pivots: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other, out of a sample of PIVOT_SAMPLE rows. The
    choice only affects how much work is saved."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("v").collect()
    sample = padded([r[0] for r in rows], width)
    chosen, nearest = [], np.full(len(sample), np.inf)
    for _ in range(min(pivots, len(sample))):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def padded(vectors, width: int, dtype: type = np.float64) -> np.ndarray:
    """A matrix with zeros behind shorter vectors."""
    out = np.zeros((len(vectors), width), dtype)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    width = pivots.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = padded(list(batch["v"]), width)
            far = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots], axis=1)
            yield batch.assign(far=list(far))

    return vectors.mapInPandas(run, "vec_id long, v array<long>, far array<double>")


def best_of_block_order(queries: pd.DataFrame, rows: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """Each query's k best among the rows, found in the order of the bounds."""
    far = np.stack(list(rows["far"]))
    near = far.argmin(axis=1)
    order = np.lexsort((far[np.arange(len(far)), near], near))
    x, far, ids = padded(list(rows["v"]), width)[order], far[order], rows["vec_id"].to_numpy()[order]
    q, q_far, q_ids = padded(list(queries["v"]), width), np.stack(list(queries["far"])), queries["vec_id"].to_numpy()
    exact = np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * width < 2**52
    whole_x = x if exact else x.astype(np.int64)
    squares, starts = (x * x).sum(axis=1), np.arange(0, len(x), BLOCK_ROWS)
    low, high = np.minimum.reduceat(far, starts), np.maximum.reduceat(far, starts)
    longest = np.maximum.reduceat(squares, starts)
    out = []
    for one, to_pivots, me in zip(q, q_far, q_ids, strict=True):
        gap = np.maximum(np.maximum(low - to_pivots, to_pivots - high), 0).max(axis=1)
        square = one @ one
        bound = (square + longest - gap * gap) / 2
        bound = np.minimum(bound, np.sqrt(square * longest))
        bound += 1e-9 * (square + longest) + 1e-6
        whole = one if exact else one.astype(np.int64)
        scores, found, done, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4
        ranked = np.argsort(-bound, kind="stable")
        while done < len(ranked) and (len(found) < k or bound[ranked[done]] >= scores[k - 1]):
            at = (starts[ranked[done : done + step], None] + np.arange(BLOCK_ROWS)).ravel()
            at = at[at < len(x)]
            at = at[ids[at] != me]
            scores = np.concatenate([scores, (whole_x[at] @ whole).astype(np.int64)])
            found = np.concatenate([found, ids[at]])
            best = np.lexsort((found, -scores))[:k]
            scores, found, done, step = scores[best], found[best], done + step, step * 2
        out.append(pd.DataFrame({"query_id": me, "vec_id": found, "score": scores}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The k rows with the largest inner product for each row that ``queries``
    selects, its own row excepted; ties go to the smaller vec_id.

    ``vectors`` has vec_id and v, an array of whole numbers whose products fit
    in 64 bits. Rows with null v take no part, shorter vectors count as
    followed by zeros, and each of several rows with one vec_id is compared.
    Queries and rows are compared in groups of bounded size, and the groups'
    best are merged.
    """
    rows = vectors.where("v is not null and vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "v")
    width, count = rows.agg(F.max(F.size("v")), F.count("*")).first()
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score long"
    if not count:
        return spark.createDataFrame([], result)
    width = max(width, 1)
    table = written(with_pivot_distances(rows, choose_pivots(rows, width)), "vector-distances")
    asked = table.where(queries)
    row_groups, query_groups = -(-count // GROUP_ROWS), -(-asked.count() // GROUP_ROWS)

    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(groups))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        ).withColumn(other, F.col(other).cast("long"))

    if not query_groups:
        return spark.createDataFrame([], result)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_block_order(left, right, k, width)

    pairs = (
        dealt(asked, "q", query_groups, "r", row_groups)
        .groupBy("q", "r")
        .cogroup(dealt(table, "r", row_groups, "q", query_groups).groupBy("q", "r"))
        .applyInPandas(compare, "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every 50th embedding among all embeddings."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return nearest(table, F.col("vec_id") % 50 == 0, 5)
