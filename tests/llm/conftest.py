"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.texts import corpus, make_edge_case_rows
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def odd(spark):
    return corpus(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def empty(spark):
    return corpus(spark, [], clashing=True)
