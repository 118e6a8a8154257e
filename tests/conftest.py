"""Shared fixtures: a session-scoped local SparkSession and per-test temporary directories."""

import os
from collections.abc import Iterator
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from cardsift import Warehouse, build_session
from cardsift.models import classifier
from cardsift.operators.segments import SMALL_GROUP_SETTING
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Tests run a lot of generated code once on small inputs, so JIT optimisation isn't worth the cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("cardsift tests", "local[4]", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset of 10,000 dirty transactions and related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def risk_learner(monkeypatch) -> Mock:
    """Spy on calls to ``classifier.learn_category_risks``."""
    spy = Mock(wraps=classifier.learn_category_risks)
    monkeypatch.setattr(classifier, "learn_category_risks", spy)
    return spy


@pytest.fixture
def oversized(spark) -> Iterator[None]:
    """Force the large-table code paths: split even small groups and disable broadcast joins."""
    with session_settings(
        spark, {SMALL_GROUP_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
