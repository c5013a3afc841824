"""Shared fixtures for the Spark session and input tables."""

import os
from dataclasses import replace

import pytest

from matchlytics.models import outcome
from matchlytics.session import (
    MAX_GROUP_ROWS,
    MAX_REPLAY_ROWS,
    MAX_SOLVER_ROWS,
    build_session,
)
from matchlytics.sources.store import Store
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Small Arrow batches force every task function to carry state across batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        # Reduce per-job overhead, since the suite runs thousands of tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    # Start outside the repository so that, as on a cluster, workers cannot import the package
    # from their working directory.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("elsewhere"))
        session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables: nulls, duplicates, hot keys, extreme values, unusual names."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, data_root):
    """Write the smallest sample tables with the edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("mixed")
    return samples.write_tables(
        output_dir, samples.build_edge_case_tables(), f"{data_root}/sf0.001"
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def few_rounds(monkeypatch):
    """Limit training to three rounds, for tests that do not depend on model quality."""
    original_fit = outcome.fit_ensembles
    monkeypatch.setattr(
        outcome,
        "fit_ensembles",
        lambda rows, settings: original_fit(rows, replace(settings, rounds=3)),
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_groups(configure):
    """Return a function that sets the maximum group or pool size, in rows, for a single task."""
    limit_keys = [MAX_GROUP_ROWS, MAX_SOLVER_ROWS, MAX_REPLAY_ROWS]
    return lambda max_rows: configure(dict.fromkeys(limit_keys, max_rows))
