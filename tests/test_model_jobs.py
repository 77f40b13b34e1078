"""The model jobs from raw tables to reports, judged on held-out providers."""

import math
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from claimrisk.models.catalogue import REMEDIES
from claimrisk.plans import (
    classifiers,
    explanation,
    features_sql,
    rescoring,
    risk,
    updates_sql,
)
from claimrisk.plans.training_data_sql import STANDARDIZED_FEATURES_SQL
from claimrisk.vocabulary import FEATURES
from tests.support import roc_area, run_sql, started_jobs

CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp"]


class Run(NamedTuple):
    rows: pd.DataFrame
    output: Path

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.output / name)


def jobs(*functions):
    return pytest.mark.parametrize("job", functions, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def started(request, spark, medium_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")

    def run(job) -> Run:
        output = root / job.__name__
        writes = "output" in job.__annotations__
        rows = job(spark, medium_tables, **({"output": str(output)} if writes else {}))
        return Run(rows.toPandas(), output)

    with started_jobs(request, run) as results:
        yield results


@pytest.fixture
def run(started, job) -> Run:
    return started[job].result()


@pytest.fixture(scope="module")
def providers(medium_tables) -> pd.DataFrame:
    return (
        run_sql(STANDARDIZED_FEATURES_SQL, medium_tables)
        .to_pandas()
        .set_index("provider")
    )


@pytest.fixture(scope="module")
def labels(providers) -> pd.Series:
    return providers.label.dropna().astype(int)


def _confusion_counts(rows: pd.DataFrame) -> list[int]:
    return np.bincount(2 * rows.label + rows.prediction, minlength=4).tolist()


def _test_size(labels: pd.Series) -> int:
    return sum(math.ceil(3 * size / 10) for size in labels.value_counts())


@jobs(classifiers.voting_ensemble)
def test_ensemble_follows_the_majority(run):
    votes = run.rows[["logistic_vote", "forest_vote", "boosting_vote"]]
    assert (run.rows.prediction == (votes.sum(axis=1) >= 2)).all() and (
        votes.sum() > 0
    ).all()
    assert run.table("test_report").balanced_accuracy.item() > 0.6


@jobs(rescoring.provider_risk_changes)
def test_scores_change_only_where_the_feed_changes_features(run, medium_tables):
    rows = run.rows.set_index("provider")
    before, after = (
        run_sql(sql, medium_tables)
        .to_pandas()
        .set_index("provider")
        .reindex(rows.index)
        .fillna(0)
        for sql in (
            features_sql.PROVIDER_FEATURES_SQL,
            updates_sql.REFRESHED_FEATURES_SQL,
        )
    )
    assert (rows.claims_before == before.claim_count).all()
    assert (rows.claims_after == after.claim_count).all()
    untouched = rows[(before == after).all(axis=1)]
    assert len(untouched) and (untouched.score_before == untouched.score_after).all()
    names = np.array(["not_suspect", "raised", "cleared", "still_suspect"])
    assert (
        rows.change == names[2 * (rows.score_before > 0.5) + (rows.score_after > 0.5)]
    ).all()
    assert set(run.table("turned").provider) == set(
        rows.index[rows.change.isin(names[1:3])]
    )


@jobs(
    risk.provider_risk_run,
    classifiers.ridge_logistic_scores,
    classifiers.lasso_logistic_scores,
    classifiers.subsample_weighted_forest_scores,
    classifiers.balanced_forest_scores,
    classifiers.boosted_tree_scores,
    classifiers.weighted_boosting_scores,
    classifiers.kernel_svm_scores,
    classifiers.oversampled_model_scores,
)
def test_held_out_providers_are_ranked_well_and_reported(run, labels):
    report = run.table("test_report")
    by = [name for name in ("variant", "model_name") if name in run.rows]
    models = [rows for _, rows in run.rows.groupby(by)] if by else [run.rows]
    for rows, reported in zip(
        models, report.sort_values(by)[CONFUSION_COLUMNS].to_numpy(), strict=True
    ):
        test = rows[rows.subset == "test"]
        assert len(rows) == len(labels) and dict(
            zip(rows.provider, rows.label)
        ) == dict(labels)
        assert len(test) == _test_size(labels)
        assert roc_area(test.label, test.score) > 0.75
        assert rows.sort_values("score").prediction.is_monotonic_increasing
        assert reported.tolist() == _confusion_counts(test)


@jobs(risk.provider_risk_run)
def test_only_test_providers_are_priced(run):
    test = run.rows[run.rows.subset == "test"]
    assert run.rows.cost.count() == test.cost.count() == len(test)
    expected = np.dot(_confusion_counts(test), [0, 100_000, 589_000, -589_000])
    assert test.cost.sum() == run.table("test_report").total_cost.item() == expected


@jobs(classifiers.oversampled_model_scores)
def test_only_training_rows_are_balanced(run):
    sizes = run.rows[run.rows.subset == "train"].groupby("label").provider.nunique()
    counts = run.table("class_counts").sort_values("label")
    assert counts.before.tolist() == sizes.tolist() and set(counts.after) == {
        sizes.max()
    }


@jobs(classifiers.compare_rebalancing)
def test_rebalancing_catches_more_fraud(run, labels):
    recall = run.rows.set_index("variant").recall
    assert set(recall.index) == set(REMEDIES) and recall["undersample"] > recall["none"]
    assert set(run.rows[CONFUSION_COLUMNS].sum(axis=1)) == {_test_size(labels)}


@jobs(risk.score_unlabelled_providers)
def test_unlabelled_and_delivered_providers_are_ranked(run, providers, medium_tables):
    expected = {
        "stored": set(providers.index[providers.label.isna()]),
        "delivery": set(
            run_sql(features_sql.DELIVERED_FEATURES_SQL, medium_tables)[0].to_pylist()
        ),
    }
    for origin, members in expected.items():
        rows = run.rows[run.rows.origin == origin]
        rows = rows.sort_values(["score", "provider"], ascending=[False, True])
        assert set(rows.provider) == members and list(rows.place) == list(
            range(1, len(rows) + 1)
        )
        assert rows.claim_count[: len(rows) // 10].mean() > rows.claim_count.mean()


@jobs(explanation.lasso_logistic_coefficients, explanation.ridge_logistic_coefficients)
def test_coefficients_minimize_their_objective(run, job, providers, labels):
    coefficients = run.rows.set_index("feature").coefficient[list(FEATURES)]
    scores = providers.loc[labels.index, list(FEATURES)]
    residuals = labels - 1 / (
        1 + np.exp(-(scores @ coefficients + run.rows.intercept[0]))
    )
    pull = residuals @ scores
    if job is explanation.lasso_logistic_coefficients:
        assert 0 < (coefficients == 0).sum() < len(FEATURES)
        expected = np.where(coefficients == 0, pull.clip(-1, 1), np.sign(coefficients))
    else:
        expected = coefficients
    np.testing.assert_allclose([*pull, residuals.sum()], [*expected, 0], atol=1e-3)


@jobs(explanation.forest_feature_importance, explanation.lasso_logistic_coefficients)
def test_features_are_placed_by_importance_then_name(run):
    ranked = run.rows.sort_values(["importance", "feature"], ascending=[False, True])
    assert sorted(ranked.feature) == sorted(FEATURES) and list(ranked.place) == list(
        range(1, 50)
    )


@jobs(explanation.compare_importances)
def test_importances_are_put_on_one_scale(run):
    for model in ("boosting", "forest", "logistic"):
        values = run.rows[f"{model}_importance"]
        expected = (values - values.mean()) / np.std(values)
        np.testing.assert_allclose(run.rows[f"{model}_z"], expected)
    assert run.rows.forest_importance.sum() == pytest.approx(1)
    assert run.rows.boosting_z.corr(run.rows.forest_z) > 0
