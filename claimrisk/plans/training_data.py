"""Training data preparation: feature scaling, splits, folds, resampling and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.dataset import join_provider_list
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.operators import neighbours, sampling
from claimrisk.operators.features import features_from_raw
from claimrisk.operators.oversampling import (
    build_balanced_table,
    generate_smote_samples,
)
from claimrisk.operators.scaling import Scaler, assemble, disassemble
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import resolve_output_folder, write_table
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import FEATURES

LABELLED_FILTER = "label IS NOT NULL"
UNLABELLED_FILTER = "label IS NULL"


def get_feature_table(warehouse: Warehouse) -> DataFrame:
    """Build provider features from claims, or read precomputed ones if the claims are absent."""
    if warehouse.holds("provider_features") and not warehouse.holds(
        "outpatient_claims"
    ):
        return warehouse.spark.read.parquet(warehouse.path("provider_features"))
    return features_from_raw(warehouse.dataset)


def provider_vectors(warehouse: Warehouse) -> DataFrame:
    """Return ``provider``, nullable ``label`` and ``features`` for every provider with features."""
    features = join_provider_list(get_feature_table(warehouse), warehouse.listed)
    return materialize(
        assemble(features, FEATURES, "provider", "label"), "provider-vectors"
    )


def get_labelled_vectors(warehouse: Warehouse) -> DataFrame:
    """Return the ``provider_vectors`` rows that have a label to train on."""
    return provider_vectors(warehouse).filter(LABELLED_FILTER)


def split_vectors(warehouse: Warehouse) -> DataFrame:
    """Materialize the labelled vectors with a stratified 70/30 train/test split in ``subset``."""
    return materialize(sampling.holdout(get_labelled_vectors(warehouse)), "split")


def get_standardized_vectors(warehouse: Warehouse) -> DataFrame:
    """Return ``provider_vectors`` as z-scores, fitting the scaler on labelled providers only."""
    vectors = provider_vectors(warehouse)
    return Scaler.fit(vectors.filter(LABELLED_FILTER), len(FEATURES)).apply(vectors)


def standardized_features(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a feature scaler on the labelled providers and apply it to all providers."""
    return disassemble(get_standardized_vectors(Warehouse(spark, tables)), FEATURES)


def holdout_splits(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign labelled providers to random 70/30 and 80/20 splits and a stratified 70/30 split."""
    labelled = Warehouse(spark, tables).labelled
    splits = labelled
    for name, test_share in {
        "plain_30": 0.3,
        "plain_20": 0.2,
        "stratified_30": 0.3,
    }.items():
        split = sampling.holdout(
            labelled, test_share, name.startswith("stratified"), seed, name
        )
        splits = splits.join(split.drop("label"), "provider")
    return splits


def plain_folds(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled providers to ten contiguous folds and five shuffled folds."""
    contiguous_folds = sampling.assign_contiguous_folds(
        Warehouse(spark, tables).labelled, 10, "contiguous_fold"
    )
    return sampling.assign_shuffled_folds(
        contiguous_folds, 5, stratified=False, seed=seed, name="shuffled_fold"
    )


def repeated_stratified_folds(
    spark: SparkSession,
    tables: str,
    folds: int = 10,
    repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the labelled providers to folds for repeated stratified k-fold cross-validation."""
    return sampling.assign_repeated_folds(
        Warehouse(spark, tables).labelled, folds, repeats, seed=seed
    )


def balanced_bootstrap_bags(
    spark: SparkSession, tables: str, bags: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw bootstrap samples with an equal number of providers from each class."""
    samples = sampling.sample_balanced_bags(
        Warehouse(spark, tables).labelled, bags, seed
    )
    return samples.select("bag", "label", "draw_no", "provider")


def minority_oversampling(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate SMOTE minority samples and write them with the original rows to ``balanced``."""
    vectors = get_labelled_vectors(Warehouse(spark, tables))
    output = resolve_output_folder(spark, output, "oversampling")
    synthetic = write_table(
        generate_smote_samples(vectors, seed=seed), f"{output}/synthetic"
    )
    write_table(build_balanced_table(vectors, synthetic), f"{output}/balanced")
    return disassemble(synthetic, FEATURES)


def approx_nearest_providers(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest labelled neighbours of each unlabelled provider.

    Results are approximate because only nearby cells are searched.
    """
    vectors = get_standardized_vectors(Warehouse(spark, tables))
    labelled = vectors.filter(LABELLED_FILTER)
    neighbour_pairs = neighbours.nearest_neighbours(
        vectors.filter(UNLABELLED_FILTER), labelled, k, exact=False
    )
    return neighbours.with_neighbour_labels(neighbour_pairs, labelled)


def nearest_neighbour_labels(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Classify unlabelled providers by majority vote of their exact nearest labelled neighbours."""
    vectors = get_standardized_vectors(Warehouse(spark, tables))
    return neighbours.predict_by_neighbour_vote(
        vectors.filter(UNLABELLED_FILTER), vectors.filter(LABELLED_FILTER), k
    )
