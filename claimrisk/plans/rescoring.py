"""Update provider risk scores with a saved model as new and corrected claims arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.models.base import Learner
from claimrisk.models.catalogue import FINAL_FOREST
from claimrisk.models.storage import RiskModel
from claimrisk.operators.scaling import assemble
from claimrisk.plans.updates import FeatureStore
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import resolve_output_folder, write_table
from claimrisk.sources.versioned import KeyedTable
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import FEATURES

_SCORES_SCHEMA = "provider string, claim_count bigint, score double, prediction int"


class ScoreStore:
    """Storage for a ``model``, its baseline ``first_scores`` and the current ``scores``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._model_path = f"{folder}/model"
        self._first = f"{folder}/first_scores"
        self._table = KeyedTable(
            spark, f"{folder}/scores", _SCORES_SCHEMA, ["provider"]
        )

    def initialize(
        self, features: DataFrame, labels: DataFrame, learner: Learner
    ) -> None:
        """Train and save the model and write the baseline scores. No-op if already initialized."""
        if self._table.next_version() == 0:
            train_df = assemble(
                features.join(labels, "provider"), FEATURES, "provider", "label"
            )
            model = RiskModel(FEATURES, learner.train(train_df))
            model.save(self._spark, self._model_path)
            self._table.commit(
                0, write_table(model.score(features, "claim_count"), self._first)
            )

    def rescore(self, features: DataFrame) -> None:
        """Score ``features`` with the saved model, upsert changes and delete absent providers."""
        scored = RiskModel.load(self._spark, self._model_path).score(
            features, "claim_count"
        )
        current_scores = self._table.read()
        new_scores = materialize(scored.select(current_scores.columns), "rescored")
        deletes = current_scores.join(new_scores, "provider", "left_anti")
        self._table.commit(
            self._table.next_version(), new_scores.subtract(current_scores), deletes
        )

    def changes(self) -> DataFrame:
        """Compare each provider's baseline and current claim count, score and prediction."""
        before = self._spark.read.parquet(self._first)
        after = self._table.read()
        return (
            before.alias("old")
            .join(after.alias("new"), "provider", "full")
            .selectExpr(
                "provider",
                "coalesce(old.claim_count, 0) AS claims_before",
                "coalesce(new.claim_count, 0) AS claims_after",
                "old.score AS score_before",
                "new.score AS score_after",
                """CASE WHEN old.prediction = 1 AND new.prediction = 1 THEN 'still_suspect'
                    WHEN old.prediction = 1 THEN 'cleared'
                    WHEN new.prediction = 1 THEN 'raised'
                    ELSE 'not_suspect' END AS change""",
            )
        )


def provider_risk_changes(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    learner: Learner = FINAL_FOREST,
) -> DataFrame:
    """Apply the claim feed, rescore providers and report which were newly flagged or cleared.

    The model is trained only once, before the feed is applied. Providers whose prediction changed
    are written to ``<output>/turned``.
    """
    warehouse = Warehouse(spark, tables)
    output = resolve_output_folder(spark, output, "risk-changes")
    feature_store = FeatureStore(spark, f"{output}/features")
    score_store = ScoreStore(spark, output)
    feature_store.initialize(warehouse.dataset)
    score_store.initialize(feature_store.read(), warehouse.labelled, learner)
    feature_store.refresh(warehouse.dataset, warehouse.read("claim_feed"))
    score_store.rescore(feature_store.read())
    changes = score_store.changes()
    labelled_changes = changes.join(warehouse.listed, "provider", "left")
    changes = materialize(
        labelled_changes.select("provider", "label", *changes.columns[1:]), "changes"
    )
    write_table(changes.filter("change IN ('raised', 'cleared')"), f"{output}/turned")
    return changes
