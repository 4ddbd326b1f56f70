import os
from pathlib import Path

import pytest

from hirelens.scale.hot_groups import HOT_ROWS_SETTING
from hirelens.session import build_session, default_settings
from tests.awkward import generate_edge_case_tables
from tests.rows import write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "hirelens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, so tune the JVM for fast warm-up and a small young generation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Vancouver",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_settings() -> dict[str, str]:
    """Force large-scale code paths on small inputs: a 12-row hot-key threshold and multi-partition shuffle joins."""
    return {
        HOT_ROWS_SETTING: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def as_on_a_cluster(spark, cluster_settings):
    with default_settings(spark, cluster_settings):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))
