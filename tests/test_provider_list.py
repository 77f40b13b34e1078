"""Tests that the provider list, which grows with the data, need not fit in driver memory."""

import re

import pytest

from claimrisk.operators import joins
from claimrisk.plans import risk, training_data
from claimrisk.sources.warehouse import Warehouse
from tests.support import get_executed_plan


def _assert_provider_list_is_shuffled(df) -> None:
    """Assert that both the provider filter and the label lookup use a sort-merge join."""
    merge_joins = re.findall(r"SortMergeJoin \[provider#.*Inner", get_executed_plan(df))
    assert len(merge_joins) >= 2 and df.collect()


@pytest.mark.parametrize(
    ("limit", "join"), [(130_000, "LeftSemi"), (64_000, "LeftAnti")]
)
def test_keys_are_broadcast_only_if_hash_table_fits_limit(spark, limit, join):
    listed_providers, df = (
        spark.range(start, start + 1_000).selectExpr(
            "printf('PRV%010d', id) AS provider"
        )
        for start in (0, 3)
    )
    matched_df = joins.filter_matching_rows(df, listed_providers, "provider", limit)
    assert re.findall(
        "BroadcastHashJoin.*(LeftSemi|LeftAnti)", get_executed_plan(matched_df)
    ) == [join]
    assert sorted(matched_df.collect()) == [(f"PRV{i:010}",) for i in range(3, 1_000)]


def test_unmatched_key_lookup_does_not_broadcast_oversized_key_set(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        joins, "materialize", lambda df, _: plans.append(get_executed_plan(df)) or df
    )
    duplicated_df = spark.range(18).selectExpr("id % 9 AS id")
    assert (
        joins.filter_matching_rows(
            duplicated_df, spark.range(7), "id", limit=100
        ).count()
        == 14
    )
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    assert re.search("(?s)SortMergeJoin.*HashAggregate", plans[0])


def test_model_input_joins_labels_without_broadcast(spark, small_tables, monkeypatch):
    monkeypatch.setattr(training_data, "materialize", lambda df, _: df)
    _assert_provider_list_is_shuffled(
        training_data.provider_vectors(Warehouse(spark, small_tables))
    )


def test_feature_stage_joins_labels_without_broadcast(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(risk, "csv_stage", lambda *args: args[-1]())
    input_paths = Warehouse(spark, small_tables).raw_paths
    _assert_provider_list_is_shuffled(
        risk._load_or_build_features(spark, input_paths, str(tmp_path), True)
    )
