"""Tests for forests too large for the driver, using synthetic vectors with a known signal."""

import numpy as np
import pyarrow as pa
import pytest
from claimrisk.models import base, catalogue, large_forest, trees
from claimrisk.models.composite import PreprocessedModel, FeatureSelector, VotingModel
from claimrisk.models.growing import TrainingSample, packed_trees
from claimrisk.models.large_forest import BinnedTreeBuilder
from claimrisk.models.logistic import LinearModel
from claimrisk.models.nodes import TreeModel, TreeEnsemble
from claimrisk.models.splits import CRITERIA, Binning, Impurity, find_split_candidates
from claimrisk.models.trees import Forest
from claimrisk.operators.sampling import TEST
from claimrisk.plans import classifiers
from tests.support import assert_same_rows, roc_area

FEATURE_NAMES = ("signal", "echo", "noise", "count", "constant")
ENTROPY = Impurity("entropy", (1, 7))


def _make_synthetic_sample(count: int, seed: int) -> TrainingSample:
    rng = np.random.default_rng(seed)
    signal, jitter, noise, label_noise = rng.normal(size=(4, count))
    columns = [signal, signal + jitter, noise, rng.poisson(2, count), np.ones(count)]
    return TrainingSample(
        np.column_stack(columns), (signal + label_noise / 2 > 1.3).astype("int32")
    )


def _table(spark, sample: TrainingSample):
    ids = [f"P{i:05}" for i in range(len(sample.labels))]
    columns = {
        "provider": ids,
        "label": sample.labels,
        "features": sample.vectors.tolist(),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


@pytest.fixture(scope="module")
def held_out(spark):
    return _table(spark, _make_synthetic_sample(1_000, 2))


@pytest.fixture(scope="module")
def forest(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            trees, "fit_estimator", lambda *_: pytest.fail("grown on the driver")
        )
        return catalogue.FINAL_FOREST.train(
            _table(spark, _make_synthetic_sample(10_500, 1))
        )


def test_large_deep_forest_is_trained_on_executors(forest, held_out):
    packed = packed_trees(forest.trees)
    fitted_trees = [TreeEnsemble.unpacked(tree) for tree in packed]
    assert len({tree.threshold.tobytes() for tree in fitted_trees}) == 100
    assert sum(map(len, packed)) < 12 * sum(len(tree.left) for tree in fitted_trees)
    scores = forest.score(held_out).toPandas()
    assert (
        scores.score.between(0, 1).all() and roc_area(scores.label, scores.score) > 0.9
    )
    assert forest.score(held_out.where("label = 2")).collect() == []


def _reference_leaf_values(
    sample: TrainingSample, weights, cuts, impurity: Impurity, depth: int
) -> np.ndarray:
    """Return each row's leaf value by recursively choosing the split with the highest gain."""

    def count_classes(mask: np.ndarray) -> np.ndarray:
        return np.bincount(sample.labels[mask], weights[mask], 2)

    node_counts = count_classes(weights > 0)
    values = np.full(len(weights), impurity.share(node_counts))
    masks = [
        column <= cut
        for column, column_cuts in zip(sample.vectors.T, cuts)
        for cut in column_cuts
    ]
    if (
        depth
        and node_counts.all()
        and (masks := [mask for mask in masks if 0 < mask.mean() < 1])
    ):
        best_mask = max(
            masks, key=lambda mask: impurity.gain(node_counts, count_classes(mask))
        )
        for mask in (best_mask, ~best_mask):
            values[mask] = _reference_leaf_values(
                sample.part(mask), weights[mask], cuts, impurity, depth - 1
            )
    predicts_both_classes = values.min() <= 0.5 < values.max()
    return (
        values
        if predicts_both_classes
        else np.full(len(weights), impurity.share(node_counts))
    )


@pytest.mark.parametrize("depth", [0, 3, 30])
@pytest.mark.parametrize("criterion", CRITERIA)
def test_histogram_tree_matches_recursive_reference(criterion, depth):
    sample = _make_synthetic_sample(400, 3)
    rng = np.random.default_rng(4)
    impurity = Impurity(criterion, (1, 7))
    binning = Binning(
        [find_split_candidates(column, sample.labels, 8) for column in sample.vectors.T]
    )
    binned = TrainingSample(binning.numbers(sample.vectors), sample.labels)
    weights = rng.poisson(1, 400)
    tree = BinnedTreeBuilder(binned, binning, impurity).tree(
        weights, depth, len(FEATURE_NAMES), rng
    )
    in_bag = sample.part(weights > 0)
    expected = _reference_leaf_values(
        in_bag, weights[weights > 0], binning.cuts, impurity, depth
    )
    np.testing.assert_allclose(
        TreeEnsemble.unpacked(tree.packed()).values(in_bag.vectors)[0], expected
    )


def test_distributed_forest_matches_mllib_regardless_of_partitioning(
    spark, held_out, monkeypatch
):
    sample = _make_synthetic_sample(2_000, 5)
    learner = Forest(40, "gini", 4, (1, 5))
    # With fewer distinct values than bins, both implementations have the same split candidates.
    train_df = _table(
        spark, sample._replace(vectors=(2 * sample.vectors).round() / 2 + 0.0)
    )
    expected = learner.train(train_df).score(held_out).toPandas().score
    monkeypatch.setattr(trees, "_MOST_MLLIB_NODES", 0)
    scored = learner.train(train_df).score(held_out).toArrow()
    assert (scored.to_pandas().score - expected).abs().mean() < 0.02
    assert_same_rows(learner.train(train_df.repartition(3)).score(held_out), scored)


def test_importance_is_highest_for_signal_and_zero_for_constant(forest):
    importances = forest.importances()
    assert (
        sum(importances) == pytest.approx(1)
        and np.argmax(importances) == 0
        and importances[4] == 0
    )


@pytest.fixture
def too_large_to_send(monkeypatch):
    monkeypatch.setattr(trees, "_MOST_MLLIB_NODES", 0)
    monkeypatch.setattr(large_forest, "_MOST_SENT_BYTES", 0)
    monkeypatch.setattr(
        large_forest, "packed_trees", lambda _: pytest.fail("sent to the driver")
    )


def test_oversized_forest_scores_without_collecting_trees(
    forest, held_out, too_large_to_send
):
    scored = forest.score(held_out).toArrow().sort_by("provider")
    assert_same_rows(scored.select(held_out.columns), held_out)
    ensemble = TreeEnsemble.joined(
        map(TreeEnsemble.unpacked, packed_trees(forest.trees))
    )
    assert np.array_equal(
        scored["score"],
        sum(ensemble.values(_make_synthetic_sample(1_000, 2).vectors)) / 100,
    )
    assert forest.score(held_out.where("label = 2")).collect() == []


def test_final_forest_does_not_downsample_large_input(spark, monkeypatch):
    train_df = spark.range(1_200_000).selectExpr(
        "string(id) AS provider",
        "int(id < 50) AS label",
        "array(double(id)) AS features",
    )
    monkeypatch.setattr(trees, "fit_spread_forest", lambda *args: args[:2])
    training, binning = catalogue.FINAL_FOREST.fit(base.build_training_set(train_df))
    assert training.rows.count() == 1_200_000 and training.stands_for == (1, 1)
    assert sum(cut < 50 for cut in binning.cuts[0]) >= 32


def test_oversized_forest_works_in_voting_ensemble(forest, held_out, too_large_to_send):
    positive_model, negative_model = (
        LinearModel([0.0] * len(FEATURE_NAMES), intercept) for intercept in (1.0, -1.0)
    )
    ensemble = VotingModel(
        ["yes", "forest", "no"], [positive_model, forest, negative_model]
    )
    votes = PreprocessedModel(
        FeatureSelector(range(len(FEATURE_NAMES))), ensemble
    ).score(held_out)
    expected = forest.score(held_out).selectExpr(
        *held_out.columns, "1 AS yes_vote", "prediction AS forest_vote", "prediction"
    )
    assert_same_rows(votes.select(expected.columns), expected)


def test_ensemble_boosting_member_does_not_downsample_large_input(spark, monkeypatch):
    train_df = spark.range(500_001).selectExpr(
        "string(id) AS provider",
        "int(id % 2) AS label",
        "array(double(id % 7)) AS features",
    )
    monkeypatch.setattr(
        trees.Boosting, "_fit_binned", lambda *args: args[2].rows.count()
    )
    assert (
        catalogue.ENSEMBLE.learner.members["boosting"].fit(
            base.build_training_set(train_df)
        )
        == 500_001
    )


def test_importances_are_aggregated_without_collecting_trees(forest, too_large_to_send):
    fitted_trees = map(TreeEnsemble.unpacked, packed_trees(forest.trees))
    expected = np.mean(
        [TreeModel(tree, len(FEATURE_NAMES)).importances() for tree in fitted_trees],
        axis=0,
    )
    np.testing.assert_allclose(forest.importances(), expected)


def test_forest_scores_only_requested_subset(
    spark, held_out, monkeypatch, too_large_to_send
):
    split_df = held_out.selectExpr(
        "*", "if(provider < 'P00300', 'test', 'train') AS subset"
    )
    monkeypatch.setattr(classifiers, "split_vectors", lambda _: split_df)
    scores = classifiers.variant_scores(
        spark, "", {"forest": Forest(8)}, only=TEST
    ).toPandas()
    assert sorted(scores.provider) == [f"P{i:05}" for i in range(300)]
    assert roc_area(scores.label, scores.score) > 0.8


def test_tree_is_independent_of_batch_size(monkeypatch):
    sample = _make_synthetic_sample(700, 7)
    fitted_trees = []
    binning = Binning(
        [find_split_candidates(column, sample.labels, 8) for column in sample.vectors.T]
    )
    binned = TrainingSample(binning.numbers(sample.vectors), sample.labels)
    for batch_size in (13, 700):
        monkeypatch.setattr(large_forest, "_ROWS_AT_ONCE", batch_size)
        rng = np.random.default_rng(8)
        builder = BinnedTreeBuilder(binned, binning, ENTROPY)
        fitted_trees.append(vars(builder.tree(rng.poisson(1, 700), 30, 2, rng)))
    assert len(fitted_trees[0]["left"]) > 20
    np.testing.assert_equal(*fitted_trees)


def test_rebalancing_comparison_does_not_cap_training_rows(
    spark, tmp_path, monkeypatch
):
    def fake_variant_scores(_spark, _tables, forests):
        unwrapped = forests | {"oversample": forests["oversample"].learner.learner}
        assert [forest.max_rows for forest in unwrapped.values()] == [None] * 6
        return spark.sql(
            "SELECT 'none' variant, 'test' subset, 1 label, 1D score, 1 prediction"
        )

    monkeypatch.setattr(classifiers, "variant_scores", fake_variant_scores)
    assert classifiers.compare_rebalancing(spark, "", str(tmp_path)).first().tp == 1
