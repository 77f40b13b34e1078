"""Synthetic minority oversampling (SMOTE; Chawla et al. 2002) as joins over feature vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.draws import DEFAULT_SEED, random_fraction, random_index
from claimrisk.operators.neighbours import knn_self_join
from claimrisk.operators.sampling import count_by_class, with_row_number
from claimrisk.sources.scratch import materialize


def generate_smote_samples(
    df: DataFrame,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    class_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Generate enough synthetic minority samples to balance the two classes.

    Each sample is interpolated by a random fraction ``gap`` between a random minority provider and
    one of its ``k`` nearest minority neighbours. No samples are generated if the minority class has
    fewer than two providers.
    """
    class_counts = class_counts or count_by_class(df)
    minority_label = min(class_counts, key=class_counts.get)
    num_minority = class_counts[minority_label]
    num_samples = (
        class_counts[1 - minority_label] - num_minority if num_minority > 1 else 0
    )

    minority = df.filter(F.col("label") == minority_label).select(
        "provider", "features"
    )
    minority = materialize(with_row_number(minority, []), "minority")
    sample_no = F.col("id")
    draws = df.sparkSession.range(1, num_samples + 1).select(
        sample_no.alias("sample_no"),
        (random_index(max(num_minority, 1), seed, "base", sample_no) + 1).alias("rank"),
        (
            random_index(max(min(k, num_minority - 1), 1), seed, "place", sample_no) + 1
        ).alias("place"),
        random_fraction(seed, "gap", sample_no).alias("gap"),
    )
    neighbours = minority.selectExpr("provider AS neighbour", "features AS towards")
    knn_pairs = (
        knn_self_join(minority, k)
        .join(neighbours, "neighbour")
        .join(minority, "provider")
    )
    return draws.join(knn_pairs, ["rank", "place"]).selectExpr(
        "sample_no",
        f"{minority_label} AS label",
        "provider AS base_provider",
        "neighbour AS neighbour_provider",
        "gap",
        "zip_with(features, towards, (base, other) -> base + gap * (other - base)) AS features",
    )


def build_balanced_table(df: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union real and ``synthetic`` rows into a training table, assigning synthetic rows new IDs."""
    real = df.selectExpr("provider", "label", "features", "false AS synthetic")
    return real.unionByName(
        synthetic.selectExpr(
            "concat('synthetic:', sample_no) AS provider",
            "label",
            "features",
            "true AS synthetic",
        )
    )
