"""Tests for tree splits, boosting and hyperparameter validation on synthetic data."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from claimrisk.errors import InputError
from claimrisk.models import trees
from claimrisk.models.exact_tree import ExactTree
from claimrisk.models.splits import midpoints, find_split_candidates
from claimrisk.models.trees import Boosting
from claimrisk.sources.scratch import materialize
from tests.support import roc_area

FEATURE_NAMES = ("signal", "echo", "count", "copy", "constant")


def test_midpoints_separate_adjacent_and_extreme_floats():
    lows = np.array([1.0, np.nextafter(1.0, 2), 1.7e308, 5e-324])
    highs = np.array([np.nextafter(1.0, 2), 1 + 2 * np.spacing(1.0), 1.79e308, 1e-323])
    assert ((lows <= midpoints(lows, highs)) & (midpoints(lows, highs) < highs)).all()


def test_boosting_splits_on_rare_positive_class_value(spark):
    # 60 of 100,000 rows are positive: six at 0.5, within the negative class range, and 54 above it.
    df = spark.range(100_000).selectExpr(
        "string(id) AS provider",
        "int(id < 60) AS label",
        "array(CASE WHEN id < 6 THEN 0.5D WHEN id < 60 THEN id ELSE id / 100001 END) AS features",
    )
    model = Boosting(1, 3, positive_weight=9).train(df)
    assert model.score(df).filter("label != prediction").isEmpty()


def test_split_candidates_cover_each_class_with_bounded_count():
    values = np.append(np.linspace(0, 1, 9_000), np.linspace(5, 6, 90))
    indices = np.arange(9_090)
    splits = find_split_candidates(values, indices >= 9_000, 8)
    assert (
        8 <= (splits < 1).sum() <= 10 and 8 <= (splits > 5).sum() <= 10 and 3 in splits
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: ExactTree(max_depth=63),
    ],
)
def test_invalid_hyperparameters_are_rejected(make):
    with pytest.raises(InputError):
        make()
