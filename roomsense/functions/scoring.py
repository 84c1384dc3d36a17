"""Saved logistic models as column expressions.

A model version is a handful of numbers (one coefficient per measurement, an
intercept and a threshold), so the one chosen for a job is read once on the
driver and inlined into the plan as literals. Scoring then is plain column
arithmetic that Catalyst folds and code-generates; no join and no Python runs
per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.schema import MEASUREMENTS


@dataclass(frozen=True)
class LinearModel:
    """One saved logistic model: P(occupied) = 1 / (1 + exp(-margin))."""

    version: int
    coefficients: dict[str, float]
    intercept: float
    threshold: float = 0.5
    saved_at: datetime | None = None
    algorithm: str = "LR"
    train_rows: int | None = None
    committed: bool = True
    extra: dict = field(default_factory=dict)

    @staticmethod
    def from_row(row) -> "LinearModel":
        """Bind coefficients to measurements by the stored feature names."""
        names = list(row["feature_names"])
        coefs = [float(c) for c in row["coefficients"]]
        if len(names) != len(coefs):
            raise ValueError(f"model version {row['version']}: {len(names)} names, {len(coefs)} coefficients")
        return LinearModel(
            version=int(row["version"]),
            coefficients=dict(zip(names, coefs)),
            intercept=float(row["intercept"]),
            threshold=float(row["threshold"]),
            saved_at=row["saved_at"],
            algorithm=row["algorithm"],
            train_rows=row["train_rows"],
            committed=bool(row["committed"]),
        )

    def coefficient(self, name: str) -> float:
        return self.coefficients.get(name, 0.0)

    def margin(self) -> Column:
        """intercept + sum of coefficient x measurement (FLOAT widened to DOUBLE)."""
        expr = F.lit(self.intercept)
        for name in MEASUREMENTS:
            expr = expr + F.lit(self.coefficient(name)) * F.col(name).cast("double")
        return expr

    def probability(self) -> Column:
        return probability_of(self.margin())

    def prediction(self) -> Column:
        return prediction_of(self.probability(), self.threshold)

    def predict_row(self, values: dict[str, float]) -> tuple[float, int]:
        """Score one reading in plain Python (used to check the plan)."""
        m = self.intercept + sum(self.coefficient(n) * float(values[n]) for n in MEASUREMENTS)
        p = 1.0 / (1.0 + math.exp(-m)) if m > -700 else 0.0
        return p, int(p > self.threshold)


def probability_of(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def prediction_of(probability: Column, threshold: float | Column) -> Column:
    """1 only when the probability is strictly above the threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(probability > t, 1).otherwise(0).cast("int")


def committed_versions(model_versions: DataFrame) -> DataFrame:
    """Versions whose write completed; the others must never be used."""
    return model_versions.where(F.col("committed"))


def newest_committed(model_versions: DataFrame) -> LinearModel | None:
    """The committed model with the largest version, or None."""
    rows = committed_versions(model_versions).orderBy(F.col("version").desc()).limit(1).collect()
    return LinearModel.from_row(rows[0]) if rows else None


def all_committed(model_versions: DataFrame) -> list[LinearModel]:
    """Every committed model version, oldest first.

    The model table holds one small row per saved version (a registry, not
    data), so it is read to the driver whole.
    """
    rows = committed_versions(model_versions).orderBy("version").collect()
    return [LinearModel.from_row(r) for r in rows]


def score(df: DataFrame, model: LinearModel, keep: list[str] | None = None) -> DataFrame:
    """Add margin, probability, prediction and model_version columns."""
    margin = model.margin()
    prob = probability_of(margin)
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(
        *cols,
        margin.alias("margin"),
        prob.alias("probability"),
        prediction_of(prob, model.threshold).alias("prediction"),
        F.lit(model.version).cast("bigint").alias("model_version"),
    )
