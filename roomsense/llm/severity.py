"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered from 0, harmless, upwards. The chance that a text reaches a
grade is the logistic function of one weighted sum of its features plus that
grade's own threshold: all thresholds share the weights. The expected severity
is the sum of these chances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import let, written
from roomsense.sources.tables import read_table

#: Labelled documents used for fitting, at most; taken by the hash of doc_id.
TRAINING_ROWS = 8_000
#: A feature has a weight if this share of the toxic examples have it, two at
#: least, and if it is this many times as common among them as among the
#: harmless ones.
LEAST_SHARE, LEAST_RATIO = 1 / 150, 8
STEMS = (4, 5, 6, 7)
PENALTY, STEPS, PACE = 1e-6, 2000, 0.5


class SeverityModel(NamedTuple):
    weights: dict[str, float]  # by feature; all others weigh nothing
    thresholds: list[float]  # one for each grade from 1 on


def features(text: Column) -> Column:
    """A text's distinct words, and their beginnings, which inflected forms
    share, marked with a star."""
    found = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))

    def stems(w: Column, size: int) -> Column:
        return F.transform(F.filter(w, lambda x: F.length(x) > size), lambda x: F.concat(F.left(x, F.lit(size)), F.lit("*")))

    def with_stems(w: Column) -> Column:
        return F.array_distinct(F.concat(w, *(stems(w, size) for size in STEMS)))

    return let(found, with_stems)


def climb(row: np.ndarray, column: np.ndarray, grades: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient steps, each scaled by the size of
    that parameter's gradients so far. ``row`` and ``column`` say which text
    has which feature."""
    levels = np.arange(1, grades.max() + 1)
    reached = grades[:, None] >= levels
    weights, past_weights = np.zeros(width), np.full(width, 1e-12)
    share = np.clip(reached.mean(axis=0), 1e-6, 1 - 1e-6)
    thresholds, past_thresholds = np.log(share / (1 - share)), np.full(len(levels), 1e-12)
    for _ in range(STEPS):
        total = np.bincount(row, weights[column], minlength=len(grades))
        error = reached - 1 / (1 + np.exp(-(total[:, None] + thresholds)))
        up = np.bincount(column, error.sum(axis=1)[row], minlength=width) / len(grades) - PENALTY * weights
        up_thresholds = error.mean(axis=0)
        past_weights += up * up
        past_thresholds += up_thresholds * up_thresholds
        weights += PACE * up / np.sqrt(past_weights)
        thresholds += PACE * up_thresholds / np.sqrt(past_thresholds)
    return weights, np.minimum.accumulate(thresholds)


def has_telling_stem(feature: str, harmless: dict[str, int]) -> bool:
    """Whether a shorter beginning tells as much, by the number of harmless
    examples that have it. It then stands for the longer ones, and for
    inflected forms that no example has."""
    word = feature.rstrip("*")
    return any(harmless.get(f"{word[:n]}*", harmless[feature] + 1) <= harmless[feature] for n in STEMS if n < len(word))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fits documents whose label ``toxic`` is 0 or 1.

    The label does not say how toxic a text is, so toxic texts with more of the
    telling features than their median get grade 2, the others grade 1. Without
    labels of both kinds, or without any telling feature, the model gives every
    text severity 0.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    examples = docs.select("doc_id", "text").join(chosen, "doc_id")
    found = written(examples.select("doc_id", "toxic", F.explode(features(F.col("text"))).alias("feature")), "severity-features")
    counted = dict(found.select("doc_id", "toxic").distinct().groupBy("toxic").count().collect())
    toxic, harmless = counted.get(1, 0), counted.get(0, 0)
    if not toxic or not harmless:
        return SeverityModel({}, [])
    n = found.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("harmless"))
    least = max(2.0, toxic * LEAST_SHARE)
    telling = n.where((F.col("toxic") >= least) & (F.col("toxic") * harmless >= (F.col("harmless") + 0.5) * toxic * LEAST_RATIO))
    seen = {r["feature"]: r["harmless"] for r in telling.collect()}
    cells = found.select("doc_id", "feature").distinct().join(telling.select("feature"), "feature").toPandas()
    cells = cells[np.array([not has_telling_stem(f, seen) for f in cells["feature"]], bool)]
    if cells.empty:
        return SeverityModel({}, [])
    names, column = np.unique(cells["feature"].to_numpy(str), return_inverse=True)
    ids = chosen.toPandas()
    place = dict(zip(ids["doc_id"], range(len(ids)), strict=True))
    row = cells["doc_id"].map(place).to_numpy(np.int64)
    grades = ids["toxic"].to_numpy(np.int64).copy()
    evidence = np.bincount(row, minlength=len(ids))
    grades[(grades > 0) & (evidence > np.median(evidence[grades > 0]))] = 2
    weights, thresholds = climb(row, column, grades, len(names))
    return SeverityModel(dict(zip(names.tolist(), weights.tolist(), strict=True)), thresholds.tolist())


def grade(docs: DataFrame, model: SeverityModel, *keep: str) -> DataFrame:
    """Adds ``severity``, the expected grade, and ``toxic_chance``, that of a
    grade above 0, to the columns kept. Null text counts as empty."""
    if not model.weights:
        return docs.select(*keep, F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic_chance"))
    weight = F.create_map(*(F.lit(x) for pair in model.weights.items() for x in pair))
    known = F.filter(features(F.col("text")), lambda f: f.isin(*model.weights))
    total = F.aggregate(known, F.lit(0.0), lambda a, f: a + weight[f])
    chances = let(total, lambda t: F.array(*(1 / (1 + F.exp(-(t + b))) for b in model.thresholds)))
    result = let(
        chances,
        lambda c: F.struct(F.aggregate(c, F.lit(0.0), lambda a, b: a + b).alias("severity"), c[0].alias("toxic_chance")),
    )
    return docs.select(*keep, F.inline(F.array(result)))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels"))
    return grade(docs, model, "doc_id").withColumn("is_toxic", F.col("toxic_chance") >= 0.5)
