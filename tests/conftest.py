"""Shared fixtures."""

import pytest

from lendlake.session import build_session
from lendlake.sources import files
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """A session with auto-broadcast joins and partition coalescing off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_release(monkeypatch):
    """Return a function that injects one failure for each of the given release versions.

    The job fails after writing the release's data, just before committing it.
    """
    original_create_text = files.create_text
    versions_to_fail = set()

    def create_text_or_fail(spark, path, text):
        version = int(path.rsplit("/", 1)[1].removesuffix(".json"))
        if version in versions_to_fail:
            versions_to_fail.remove(version)
            raise InterruptedError("stopped by the test")
        original_create_text(spark, path, text)

    monkeypatch.setattr(files, "create_text", create_text_or_fail)
    return lambda *versions: versions_to_fail.update(versions)
