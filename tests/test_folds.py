"""Tests that cross-validation folds sharing a cache match independently built training sets."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.models import base
from claimrisk.models.base import Learner, TrainingSet, training_set
from claimrisk.models.logistic import LinearModel


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with folds of 11, 10 and 10 labelled rows, plus one unlabelled row."""
    return spark.range(0, 32, 1, 2).selectExpr(
        "string(id) AS provider",
        "if(id < 31, int(id % 4 = 0), NULL) AS label",
        "array(double(id), 1D) AS features",
        "int(id % 3) AS fold",
    )


def _summarize_training_set(training: TrainingSet) -> tuple:
    rows_with_partition_id = training.rows.select("*", F.spark_partition_id()).collect()
    return rows_with_partition_id, training.sizes, training.width


def test_fold_partitioning_matches_standalone_training_set(rows, monkeypatch):
    monkeypatch.setattr(base, "_FEWEST_ROWS_PER_TASK", 10)
    with base.fold_sets(rows, 3) as folds:
        assert [fold.training.tasks for fold in folds] == [2, 3, 3]
        for fold_id, training, held_out_df in folds:
            assert sorted(held_out_df.collect()) == sorted(
                rows.filter(f"fold = {fold_id}").collect()
            )
            with training_set(rows.filter(f"fold != {fold_id}")) as standalone:
                assert _summarize_training_set(training) == _summarize_training_set(
                    standalone
                )


def test_rejects_fold_with_empty_training_set(rows):
    with pytest.raises(InputError, match="no labelled providers"):
        with base.fold_sets(rows.filter("fold = 1"), 3):
            pass


@dataclass(frozen=True)
class _RowCountingLearner(Learner):
    counts: list = field(default_factory=list)

    def fit(self, training):
        self.counts.append(training.rows.count())
        return LinearModel([0.0] * training.width, 0.0)
