"""Model quality tests on the largest sample tables, using one shared feature table."""

import shutil

import pytest

from claimrisk.plans import classifiers, explanation
from claimrisk.plans.training_data import get_feature_table
from claimrisk.sources.warehouse import Warehouse
from tests.support import roc_area, started_jobs

SCORE_COLUMNS = {
    "provider": "string",
    "label": "int32",
    "subset": "string",
    "score": "double",
    "prediction": "int32",
}

# Minimum ROC AUC and recall on held-out providers.
QUALITY_THRESHOLDS = {
    classifiers.subsample_weighted_forest_scores: (0.85, 0.65),
    classifiers.balanced_forest_scores: (0.85, 0.65),
    classifiers.weighted_boosting_scores: (0.85, 0),
    classifiers.boosted_tree_scores: (0.87, 0),
    classifiers.kernel_svm_scores: (0.83, 0),
    classifiers.ridge_logistic_scores: (0.87, 0),
}


def jobs(*functions):
    return pytest.mark.parametrize("job", functions, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def started(request, spark, large_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("features")
    features = get_feature_table(Warehouse(spark, large_tables))
    features.write.parquet(f"{tables_dir}/provider_features.parquet")
    shutil.copy(f"{large_tables}/providers.parquet", tables_dir)
    with started_jobs(
        request, lambda job: job(spark, str(tables_dir)).toArrow()
    ) as results:
        yield results


@jobs(*QUALITY_THRESHOLDS)
def test_holdout_auc_and_recall_exceed_thresholds(started, job):
    table, (min_auc, min_recall) = started[job].result(), QUALITY_THRESHOLDS[job]
    assert {name: str(table[name].type) for name in SCORE_COLUMNS} == SCORE_COLUMNS
    test_df = table.to_pandas().query("subset == 'test'")
    for _, scores in test_df.groupby("variant" if "variant" in test_df else "subset"):
        assert len(scores) > 2_000 and roc_area(scores.label, scores.score) > min_auc
        assert scores.prediction[scores.label == 1].mean() > min_recall


@jobs(explanation.compare_importances)
def test_boosting_and_forest_importances_are_positively_correlated(started, job):
    importances = started[job].result().to_pandas()
    assert importances.boosting_z.corr(importances.forest_z) > 0


@jobs(explanation.forest_feature_importance)
def test_inpatient_feature_outranks_coverage_and_state_features(started, job):
    ranks = started[job].result().to_pandas().set_index("feature").place
    assert ranks["inpatient"] < ranks.filter(regex="^(state|noofmonths)_").min()
