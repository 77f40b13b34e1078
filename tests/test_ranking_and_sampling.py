"""Tests for distributed ranking against standard windows, and for sample size and reproducibility."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.operators import ranking, sampling
from claimrisk.plans import training_data
from claimrisk.sources.warehouse import Warehouse
from tests.support import assert_same_rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def _make_providers(spark, count, flagged_every=7):
    return spark.range(count).selectExpr(
        "format_string('P%05d', id) AS provider",
        f"int(id % {flagged_every} = 0) AS label",
    )


def test_running_totals_across_partitions_match_standard_window(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 != 0 THEN string(id % 40) END AS team",
        "if(id % 11 = 0, NULL, id % 17) AS level",
    )
    order_by = [F.desc_nulls_first("level"), "id"]
    window = Window.partitionBy("team")
    expected = df.withColumns(
        {
            "sum": F.sum("id").over(window.orderBy(*order_by)),
            "sum_total": F.sum("id").over(window),
        }
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        totals = ranking.with_running_totals(
            df, ["team"], order_by, {"sum": F.col("id")}
        )
        assert len(totals.inputFiles()) == 13
        assert_same_rows(totals, expected)
        ranks = ranking.with_rank(df, ["team"], order_by).drop("rank_total")
        expected_rank = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
        assert_same_rows(ranks, df.withColumn("rank", expected_rank))


def test_quantiles_match_numpy(spark):
    rng = random.Random(3)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    groups = {
        size: [rng.randrange(-9, 40) / 2 for _ in range(size)]
        for size in (1, 2, 5, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        df = spark.createDataFrame(rows, "size int, x double")
        positions = ranking.compute_value_positions(df, ["size"], "x").groupBy("size")
        actual = positions.agg(
            *(ranking.quantile("x", p) for p in probabilities)
        ).collect()
    assert len(actual) == len(groups)
    for size, *quantiles in actual:
        assert quantiles == pytest.approx(np.quantile(groups[size], probabilities))


def test_holdouts_have_exact_sizes_and_ignore_id_order(spark, medium_tables):
    splits = training_data.holdout_splits(spark, medium_tables).toPandas()
    assert splits.provider.is_unique
    assert len(splits) == Warehouse(spark, medium_tables).labelled.count()
    assert (splits.plain_30 == "test").sum() == math.ceil(3 * len(splits) / 10)
    assert (splits.plain_20 == "test").sum() == math.ceil(len(splits) / 5)
    for _, stratum in splits.groupby("label"):
        assert (stratum.stratified_30 == "test").sum() == math.ceil(
            3 * len(stratum) / 10
        )
    assert (
        abs(np.corrcoef(splits.provider.rank(), splits.plain_30 == "test")[0, 1]) < 0.15
    )


def test_holdout_size_is_unaffected_by_floating_point_error(spark):
    assert math.ceil(100 * 0.07) == 8
    split_df = sampling.holdout(_make_providers(spark, 100), 0.07, stratified=False)
    assert split_df.where(sampling.TEST).count() == 7


@pytest.mark.parametrize("count", [3, 10, 47])
def test_contiguous_folds_assign_remainder_to_first_folds(spark, count):
    folds = (
        sampling.assign_contiguous_folds(_make_providers(spark, count), 10)
        .orderBy("provider")
        .collect()
    )
    chunks = np.array_split(range(count), 10)
    assert [row.fold for row in folds] == [
        fold for fold, chunk in enumerate(chunks) for _ in chunk
    ]


def test_plain_folds_have_balanced_sizes(spark, medium_tables):
    folds = (
        training_data.plain_folds(spark, medium_tables)
        .toPandas()
        .sort_values("provider")
    )
    assert folds.contiguous_fold.is_monotonic_increasing
    assert sorted(set(folds.shuffled_fold)) == list(range(5))
    assert np.ptp(folds.shuffled_fold.value_counts()) <= 1


def test_repeated_folds_are_stratified_and_shuffled_independently(spark, medium_tables):
    folds = training_data.repeated_stratified_folds(spark, medium_tables).toPandas()
    for _, stratum in folds.groupby(["repeat_no", "label"]):
        assert np.ptp(np.bincount(stratum.fold, minlength=10)) <= 1
    by_repeat = folds.pivot(index="provider", columns="repeat_no", values="fold")
    assert (
        list(by_repeat.columns) == [0, 1, 2] and len(by_repeat.drop_duplicates()) > 300
    )


def test_bags_are_balanced_and_sampled_with_replacement(spark, medium_tables):
    labels = (
        Warehouse(spark, medium_tables).labelled.toPandas().set_index("provider").label
    )
    bags = training_data.balanced_bootstrap_bags(spark, medium_tables).toPandas()
    minority_count = labels.value_counts().min()
    assert (
        len(bags) == 20 * minority_count
        and (bags.provider.map(labels) == bags.label).all()
    )
    for _, draws in bags.groupby(["bag", "label"]):
        assert sorted(draws.draw_no) == list(range(1, minority_count + 1))
    distinct_fraction = (
        bags[bags.label == 1].groupby("bag").provider.nunique().mean() / minority_count
    )
    assert distinct_fraction == pytest.approx(1 - 1 / math.e, abs=0.05)


def test_bootstrap_samples_uniformly_across_chunks(spark):
    sampled_df = sampling.bootstrap(
        _make_providers(spark, 5), [], draws=25_000
    ).toPandas()
    assert sorted(sampled_df.draw_no) == list(range(1, 25_001))
    assert sampled_df.provider.value_counts().between(4700, 5300).sum() == 5


def test_exploded_bag_arrays_match_bootstrap_rows(spark):
    providers = _make_providers(spark, 50)
    exploded_df = sampling.with_bags(providers, ["label"], 20, 3).selectExpr(
        "provider", "explode(bags) bag"
    )
    assert_same_rows(
        exploded_df,
        sampling.bootstrap(providers, ["label"], 20, 3).select("provider", "bag"),
    )


def test_balanced_bags_are_empty_for_single_class_input(spark):
    assert (
        sampling.sample_balanced_bags(
            _make_providers(spark, 5, flagged_every=1), 3
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "sample",
    [
        lambda df, seed: sampling.holdout(df, seed=seed),
        lambda df, seed: sampling.assign_repeated_folds(df, 4, 2, seed=seed),
        lambda df, seed: sampling.sample_balanced_bags(df, 2, seed),
    ],
    ids=["holdout", "folds", "bags"],
)
def test_samples_depend_on_seed_but_not_partitioning(spark, sample):
    providers = _make_providers(spark, 300)
    baseline = sorted(sample(providers, 1).collect())
    with settings(spark, MANY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": 3}):
        assert sorted(sample(providers.repartition(5), 1).collect()) == baseline
    assert sorted(sample(providers, 2).collect()) != baseline


def test_invalid_sampling_arguments_raise_input_error(spark):
    providers = _make_providers(spark, 3)
    for invalid_call in (
        lambda: sampling.holdout(providers, 1.5),
        lambda: sampling.assign_shuffled_folds(providers, 1),
        lambda: sampling.assign_repeated_folds(providers, 2, 0),
        lambda: sampling.bootstrap(providers, [], 1, bags=0),
    ):
        with pytest.raises(InputError):
            invalid_call()
