"""Per-provider feature vector assembly and optional z-score standardization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError


def assemble(
    df: DataFrame, feature_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and an ordered ``features`` array, filling null features with 0."""
    missing_cols = [name for name in feature_cols if name not in df.columns]
    if missing_cols:
        raise InputError(f"the feature table lacks {', '.join(missing_cols)}")
    values_sql = ", ".join(f"coalesce(double(`{name}`), 0)" for name in feature_cols)
    return df.selectExpr(*passthrough_cols, f"array({values_sql}) AS features")


def disassemble(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one column per name in ``feature_cols``."""
    columns = (
        f"features[{index}] AS `{name}`" for index, name in enumerate(feature_cols)
    )
    return df.selectExpr("* EXCEPT (features)", *columns)


@dataclass(frozen=True)
class Scaler:
    """Standardize features using fitted means and population standard deviations.

    A feature that was constant during fitting has standard deviation 0 and is scaled to 0.
    """

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, num_features: int) -> Scaler:
        """Fit a scaler on ``features`` arrays of length ``num_features``."""
        statistics = (
            df.selectExpr("posexplode(features) AS (position, value)")
            .groupBy("position")
            .agg(
                F.avg("value"),
                F.expr("if(min(value) < max(value), stddev_pop(value), 0)"),
            )
        )
        means = [0.0] * num_features
        stddevs = [0.0] * num_features
        for position, mean, stddev in statistics.collect():
            means[position], stddevs[position] = mean, stddev
        return cls(tuple(means), tuple(stddevs))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with its z-scores."""
        z_scores = (
            f"(features[{position}] - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for position, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        )
        return df.withColumn("features", F.expr(f"array({', '.join(z_scores)})"))
