"""Deployed failure-risk models and the scoring expression.

A deployed model is a standardised logistic regression stored as two small
tables: one row of settings per version (intercept, threshold, horizon,
window) and one row per input feature (position, name, center, scale,
weight). Its size is bounded by the manifest, so it is read to the driver
once and turned into one Spark expression:

    z = intercept + sum(weight * (value - center) / scale)
    failure_risk = 1 / (1 + exp(-z))

which scores rows where they are, with no shuffle and no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import sigmoid
from ..sources.tables import read_model_versions, read_model_weights


@dataclass(frozen=True)
class LinearModel:
    """A standardised logistic-regression model with its feature manifest."""

    version: str
    manifest: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    threshold: float
    horizon: int
    window: int

    def __post_init__(self) -> None:
        if not self.manifest:
            raise ValueError(f"model {self.version!r} has an empty feature manifest")
        n = len(self.manifest)
        if not (len(self.centers) == len(self.scales) == len(self.weights) == n):
            raise ValueError("manifest, centers, scales and weights differ in length")

    def logit(self, value_of: Callable[[str], Column]) -> Column:
        """The linear score of the features ``value_of(name)``."""
        z = F.lit(self.intercept)
        for name, c, s, w in zip(self.manifest, self.centers, self.scales, self.weights):
            z = z + F.lit(w) * ((value_of(name) - F.lit(c)) / F.lit(s))
        return z

    def risk(self, value_of: Callable[[str], Column]) -> Column:
        return sigmoid(self.logit(value_of))

    def verdict(self, risk: Column) -> Column:
        """Positive when the risk reaches the threshold (inclusive)."""
        return risk >= F.lit(self.threshold)

    def all_finite(self, value_of: Callable[[str], Column]) -> Column:
        """True when every manifest feature is finite.

        A sum of ``value * 0`` is 0 exactly when all values are finite: NaN
        and infinities give NaN, NULL gives NULL. One short expression keeps
        the scoring projection within the code-generation size limit.
        """
        probe = F.lit(0.0)
        for name in self.manifest:
            probe = probe + value_of(name) * F.lit(0.0)
        return F.coalesce(probe == F.lit(0.0), F.lit(False))

    def to_rows(self) -> list[tuple]:
        return [
            (self.version, i + 1, n, c, s, w)
            for i, (n, c, s, w) in enumerate(zip(self.manifest, self.centers, self.scales, self.weights))
        ]


def model_from_tables(versions: DataFrame, weights: DataFrame, version: str) -> LinearModel:
    """Read one model version from its settings and weight tables.

    An unknown version, or a version without weight rows, is an error.
    """
    settings = versions.where(F.col("model_version") == version).limit(2).collect()
    if not settings:
        raise ValueError(f"unknown model version {version!r}")
    row = settings[0]
    w = (
        weights.where(F.col("model_version") == version)
        .dropDuplicates(["model_version", "position"])
        .orderBy("position")
        .select("feature", "center", "scale", "weight")
        .collect()
    )
    if not w:
        raise ValueError(f"model version {version!r} has no feature manifest")
    return LinearModel(
        version=version,
        manifest=tuple(r["feature"] for r in w),
        centers=tuple(float(r["center"]) for r in w),
        scales=tuple(float(r["scale"]) for r in w),
        weights=tuple(float(r["weight"]) for r in w),
        intercept=float(row["intercept"]),
        threshold=float(row["threshold"]),
        horizon=int(row["horizon_cycles"]),
        window=int(row["window_rows"]),
    )


def load_deployed(spark: SparkSession, tables: str, version: str) -> LinearModel:
    return model_from_tables(read_model_versions(spark, tables), read_model_weights(spark, tables), version)


def columns_of(df_columns: list[str]) -> Callable[[str], Column]:
    """Look features up as columns of a wide table; absent ones are an error."""
    present = set(df_columns)

    def value_of(name: str) -> Column:
        if name not in present:
            raise ValueError(f"feature {name!r} is not a column of the feature table")
        return F.col(name)

    return value_of


def score_wide(features: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``failure_risk`` and ``predicted`` (0/1)."""
    value_of = columns_of(features.columns)
    scored = features.select(*keep, model.logit(value_of).alias("_z"))
    return scored.select(*keep, sigmoid(F.col("_z")).alias("failure_risk")).withColumn(
        "predicted", model.verdict(F.col("failure_risk")).cast("bigint")
    )
