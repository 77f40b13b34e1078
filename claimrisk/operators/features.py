"""Provider-level billing, patient and network features."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.dataset import Dataset, join_provider_list
from claimrisk.errors import InputError
from claimrisk.functions import slots
from claimrisk.functions.recode import fill_null_zero
from claimrisk.operators.cleaning import (
    impute_deductible,
    build_patient_visits,
    deductible_mode,
    with_billing_columns,
    with_flags,
    with_patients,
)
from claimrisk.operators.duplicates import (
    count_non_duplicates,
    compute_claim_signatures,
)
from claimrisk.operators.network import compute_provider_degrees
from claimrisk.operators.ranking import top_rows
from claimrisk.schema import DIAGNOSIS_CODE_COLUMNS, PHYSICIAN_ROLES
from claimrisk.vocabulary import (
    NUM_TOP_PHYSICIANS,
    DEFAULT_VOCABULARY,
    MEAN_FEATURES,
    Vocabulary,
)


def _totals(sum_cols: Sequence[str], mean_cols: Sequence[str]) -> list[Column]:
    return [
        *(F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in sum_cols),
        *(F.expr(f"avg(`{name}`) AS `{name}`") for name in mean_cols),
    ]


def aggregate_by_provider(
    claims: DataFrame, sum_cols: Sequence[str], mean_cols: Sequence[str]
) -> DataFrame:
    """Compute each provider's ``claim_count``, network degrees, and the given sums and means.

    Patient attributes are weighted by claim. Nulls are ignored, and an all-null sum is 0.
    """
    totals = claims.groupBy("provider").agg(
        F.count("*").alias("claim_count"), *_totals(sum_cols, mean_cols)
    )
    return totals.join(compute_provider_degrees(claims), "provider")


def count_claims_per_patient(
    claims: DataFrame, labels: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Return patient rows with a ``claims`` count per ``inpatient`` flag and provider ``label``.

    Claims are aggregated before the patient join so that high-volume patients do not cause skew.
    """
    count_structs = ", ".join(
        f"struct({inpatient} AS inpatient, {label} AS label,"
        f" count_if(inpatient = {inpatient} AND label = {label}) AS claims)"
        for inpatient, label in itertools.product((0, 1), repeat=2)
    )
    grouped = claims.join(labels, "provider").groupBy("beneid")
    counts = beneficiaries.join(
        grouped.agg(F.expr(f"array({count_structs}) AS kinds")), "beneid"
    )
    return counts.selectExpr(*beneficiaries.columns, "inline(kinds)").filter(
        "claims > 0"
    )


def _with_duplicates(providers: DataFrame, signatures: DataFrame) -> DataFrame:
    return (
        providers.join(count_non_duplicates(signatures), "provider", "left")
        .withColumn(
            "duplicate", F.col("claim_count") - fill_null_zero("one_off_claims")
        )
        .drop("one_off_claims")
    )


def with_duplicate_counts(providers: DataFrame, dataset: Dataset) -> DataFrame:
    """Set each provider's ``duplicate`` count; ``claim_count`` must be its usable claim count."""
    return _with_duplicates(
        providers, dataset.usable(compute_claim_signatures(dataset.claims))
    )


def _get_additive_features(vocabulary: Vocabulary) -> list[str]:
    return [name for name in vocabulary.sum_features if name != "duplicate"]


def build_feature_inputs(
    claims: DataFrame,
    beneficiaries: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project imputed claims of known patients to the feature inputs and the ``keep`` columns."""
    base_vocab = replace(vocabulary, flagged_diagnoses=())
    with_signature = claims.withColumn("signature", slots.code_signature())
    return with_flags(
        with_patients(with_signature, beneficiaries, base_vocab), base_vocab
    ).selectExpr(
        *("provider", "beneid", "attendingphysician", "signature"),
        *(*_get_additive_features(base_vocab), *MEAN_FEATURES, *keep),
    )


def _get_available_features(
    df: DataFrame, vocabulary: Vocabulary
) -> tuple[list[str], list[str]]:
    """Return the names of the sum features and mean features present in ``df``."""
    available = set(df.columns)
    sum_cols = [
        name for name in _get_additive_features(vocabulary) if name in available
    ]
    return sum_cols, [name for name in MEAN_FEATURES if name in available]


def features_from_raw(
    dataset: Dataset,
    feature_set: str = "full",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build features for every provider with at least one usable claim.

    Equivalent to ``features_from_clean(clean_claims(dataset))`` but shuffles far less data. Amounts
    and codes are aggregated map-side, the only join to patient attributes carries two ids and a
    date per claim, and duplicates are counted without flagging individual claims.
    """
    base_vocab = replace(vocabulary, flagged_diagnoses=())
    matched_claims = dataset.of_known_patients(dataset.claims)
    usable_claims = dataset.of_listed_providers(matched_claims)
    imputed = impute_deductible(matched_claims, deductible_mode(dataset.claims))
    billing = with_billing_columns(imputed, base_vocab)
    visits = build_patient_visits(dataset.claims, dataset.beneficiaries, base_vocab)
    visit_stats = visits.groupBy("provider").agg(
        *_totals(*_get_available_features(visits, base_vocab))
    )
    stats = aggregate_by_provider(
        billing, *_get_available_features(billing, base_vocab)
    ).join(visit_stats, "provider", "left")
    if dataset.providers is not None:
        stats = join_provider_list(stats, dataset.providers.select("provider"))
    features = _with_duplicates(stats, compute_claim_signatures(usable_claims))
    return _select_feature_set(features, usable_claims, feature_set, vocabulary)


def features_from_clean(
    claims: DataFrame,
    feature_set: str = "full",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build features for every provider in the output of ``clean_claims``."""
    missing_cols = sorted(
        {*vocabulary.sum_features, *MEAN_FEATURES} - set(claims.columns)
    )
    if missing_cols:
        raise InputError(
            f"these are not clean claims; they lack {', '.join(missing_cols)}"
        )
    features = aggregate_by_provider(claims, vocabulary.sum_features, MEAN_FEATURES)
    return _select_feature_set(features, claims, feature_set, vocabulary)


def _select_feature_set(
    features: DataFrame, claims: DataFrame, feature_set: str, vocabulary: Vocabulary
) -> DataFrame:
    feature_cols = vocabulary.features(feature_set)
    if feature_set == "physicians":
        features = with_physician_features(features, claims, vocabulary)
    return features.selectExpr("provider", *feature_cols)


def get_top_physicians(claims: DataFrame, limit: int = NUM_TOP_PHYSICIANS) -> DataFrame:
    """Return the top ``limit`` physicians by claim count in any role; ``place`` is the rank."""
    physicians = claims.select(
        F.explode(slots.distinct_codes(PHYSICIAN_ROLES)).alias("physician")
    )
    counts = physicians.groupBy("physician").agg(F.count("*").alias("claims"))
    return top_rows(counts, [], [F.desc("claims"), "physician"], limit)


def collect_physician_ids(ranked: DataFrame) -> list[str]:
    """Collect the ids from ``get_top_physicians`` in rank order."""
    return [
        row.physician for row in sorted(ranked.collect(), key=lambda row: row.place)
    ]


def indicator_columns(
    physicians: Sequence[str], vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> dict[str, Column]:
    """Build claim indicators for each physician, no physician, no diagnosis and non-main diagnoses.

    ``phy_1`` corresponds to the first physician, and so on; unused positions are 0.
    """
    ranks = range(1, max(len(physicians), NUM_TOP_PHYSICIANS) + 1)
    default_flags = {f"phy_{rank}": F.lit(0) for rank in ranks}
    return {
        **default_flags,
        **slots.code_flags(PHYSICIAN_ROLES, dict(zip(default_flags, physicians))),
        "none_phy": 1 - slots.any_non_null(PHYSICIAN_ROLES),
        "none_diagcode": 1 - slots.any_non_null(DIAGNOSIS_CODE_COLUMNS),
        "other_diagcode": slots.has_other_code(
            DIAGNOSIS_CODE_COLUMNS, vocabulary.main_diagnoses
        ),
    }


def build_physician_features(
    claims: DataFrame,
    physicians: Sequence[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute ``claim_count`` and the sums of the ``indicator_columns`` for each provider."""
    flags = indicator_columns(physicians, vocabulary)
    return claims.groupBy("provider").agg(
        F.count("*").alias("claim_count"),
        *(F.sum(flag).alias(name) for name, flag in flags.items()),
    )


def with_physician_features(
    features: DataFrame, claims: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add the columns from ``build_physician_features``.

    Uses the vocabulary's physicians, falling back to the top physicians by claim count.
    """
    physicians = vocabulary.physicians or collect_physician_ids(
        get_top_physicians(claims)
    )
    physician_features = build_physician_features(claims, physicians, vocabulary)
    return features.join(physician_features.drop("claim_count"), "provider")
