import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagloom.operators.lookup import BROADCAST_SETTING
from tagloom.session import SESSION_SETTINGS
from tests.awkward import generate_edge_case_datasets
from tests.builders import write_datasets

BROADCAST_LIMITS = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")

# The JVM's optimising JIT compiler is not worth its overhead for hundreds of tiny jobs.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tagloom tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Use a zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # Expose dependence on the JVM default charset, which is ASCII on machines without a locale.
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dfile.encoding=US-ASCII {_FAST_JIT_OPTIONS}",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def datasets(tmp_path):
    """Return a factory that writes datasets to a new folder. Omitted datasets are written empty."""
    folders = (tmp_path / f"data{number}" for number in range(100))
    return lambda **rows_by_dataset: write_datasets(next(folders), **rows_by_dataset)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "results" / "out"


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the code path for tables too large to broadcast."""
    for config_key in BROADCAST_LIMITS:
        spark.conf.set(config_key, "-1")
    yield
    for config_key in BROADCAST_LIMITS:
        spark.conf.unset(config_key)
