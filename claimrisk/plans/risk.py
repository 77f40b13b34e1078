"""Production pipeline: train and evaluate the final model, and rank providers for investigation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.concurrency import run_concurrently
from claimrisk.dataset import join_provider_list, get_provider_labels
from claimrisk.models.base import Learner
from claimrisk.models.catalogue import FINAL_FOREST
from claimrisk.models.storage import RiskModel
from claimrisk.operators.features import features_from_raw
from claimrisk.operators.metrics import (
    PROVIDER_COST_MATRIX,
    CostMatrix,
    build_metric_report,
)
from claimrisk.operators.ranking import with_rank
from claimrisk.operators.sampling import TEST, TRAIN, holdout
from claimrisk.operators.scaling import assemble
from claimrisk.plans.features import csv_bundle_features
from claimrisk.plans.ingest import load_dataset, require_inputs
from claimrisk.plans.training_data import LABELLED_FILTER, UNLABELLED_FILTER
from claimrisk.session import configure
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import csv_stage, resolve_output_folder, write_table
from claimrisk.sources.warehouse import RAW_TABLES, Warehouse
from claimrisk.vocabulary import FEATURES


def _load_or_build_features(
    spark: SparkSession, inputs: Sequence[str], output: str, allow_empty: bool
) -> DataFrame:
    """Build features and labels in ``<output>/features``.

    A completed build from the same inputs is reused.
    """
    require_inputs(configure(spark), inputs, RAW_TABLES)

    def build_features() -> DataFrame:
        dataset = load_dataset(spark, inputs, f"{output}/ingest", allow_empty)
        return join_provider_list(
            features_from_raw(dataset), get_provider_labels(dataset.providers)
        )

    return csv_stage(spark, f"{output}/features", inputs, build_features)


def train_and_evaluate(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    learner: Learner = FINAL_FOREST,
    prices: CostMatrix = PROVIDER_COST_MATRIX,
    test_share: float = 0.3,
    allow_empty: bool = False,
) -> DataFrame:
    """Train on the four raw inputs and write the ``model``, its ``scores`` and a ``test_report``.

    Empty inputs are rejected unless ``allow_empty`` is set.
    """
    features = _load_or_build_features(spark, inputs, output, allow_empty).filter(
        LABELLED_FILTER
    )
    split_df = holdout(assemble(features, FEATURES, "provider", "label"), test_share)
    split_df = materialize(split_df, "split")
    model = learner.train(split_df.filter(TRAIN))
    cost = F.when(F.expr(TEST), prices.of_outcome()).alias("cost")
    scored = model.score(split_df).select(
        "provider", "label", "subset", "score", "prediction", cost
    )

    def write_scores_and_report() -> DataFrame:
        scores = write_table(scored, f"{output}/scores")
        write_table(
            build_metric_report(scores.filter(TEST), prices=prices),
            f"{output}/test_report",
        )
        return scores

    scores, _ = run_concurrently(
        spark,
        write_scores_and_report,
        lambda: RiskModel(FEATURES, model).save(spark, f"{output}/model"),
    )
    return scores


def train_on_all(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    learner: Learner = FINAL_FOREST,
    allow_empty: bool = False,
) -> DataFrame:
    """Save a ``model`` trained on all labelled providers and return the unlabelled feature rows."""
    features = _load_or_build_features(spark, inputs, output, allow_empty)
    model = learner.train(
        assemble(features.filter(LABELLED_FILTER), FEATURES, "provider", "label")
    )
    RiskModel(FEATURES, model).save(spark, f"{output}/model")
    return features.filter(UNLABELLED_FILTER)


def rank_providers(
    spark: SparkSession,
    model_path: str,
    feature_tables: Mapping[str, DataFrame],
    output: str,
) -> DataFrame:
    """Score feature tables, keyed by ``origin``, with a saved model and write their rankings."""
    model = RiskModel.load(configure(spark), model_path)
    scored_tables = (
        model.score(features, "claim_count").select(
            F.lit(origin).alias("origin"),
            "provider",
            "claim_count",
            "score",
            "prediction",
        )
        for origin, features in feature_tables.items()
    )
    scores = materialize(reduce(DataFrame.union, scored_tables), "scores")
    ranked = with_rank(scores, ["origin"], [F.desc("score"), "provider"], "place")
    return write_table(ranked.drop("place_total"), output)


def provider_risk_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    prices: CostMatrix = PROVIDER_COST_MATRIX,
) -> DataFrame:
    """Train the final forest, score labelled providers and compute the cost of test-set errors."""
    inputs = Warehouse(spark, tables).raw_paths
    output = resolve_output_folder(spark, output, "risk")
    return train_and_evaluate(spark, inputs, output, prices=prices, allow_empty=True)


def score_unlabelled_providers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on all labelled providers, then rank unlabelled ones and those in the CSV delivery."""
    output = resolve_output_folder(spark, output, "ranking")
    unlabelled_features, delivery_features = run_concurrently(
        spark,
        lambda: train_on_all(
            spark, Warehouse(spark, tables).raw_paths, output, allow_empty=True
        ),
        lambda: csv_bundle_features(spark, tables, f"{output}/delivery"),
    )
    feature_tables = {"stored": unlabelled_features, "delivery": delivery_features}
    return rank_providers(spark, f"{output}/model", feature_tables, f"{output}/ranking")
