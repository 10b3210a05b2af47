"""Shared fixtures for the Spark session, lakes and snapshots."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from somnolake.queries.common import LAYOUT_CONFIG_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LAYOUTS
from tests.awkward import write_edge_case_snapshot

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)

# Each Hypothesis example runs a Spark job, so use a few examples with many keys each.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session with task retries and a time zone far from UTC, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 5_000)
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config(LAYOUT_CONFIG_KEY, "small")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(test_data, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample snapshot with hot keys and edge-case rows added."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_edge_case_snapshot(test_data / "sf0.001", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def new_lake(spark, tmp_path_factory) -> Callable[..., Lake]:
    def make_lake(layout: str = "medium") -> Lake:
        return Lake(
            spark,
            str(tmp_path_factory.mktemp("lake")),
            f"test_{uuid4().hex[:8]}_",
            LAYOUTS[layout],
        )

    return make_lake


@pytest.fixture
def lake(new_lake) -> Lake:
    return new_lake()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override ``spark.sql`` settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(f"spark.sql.{name}"))
            spark.conf.set(f"spark.sql.{name}", value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def large_layout(spark) -> Iterator[None]:
    """Make the built-in queries use the large-cluster lake layout for the duration of the test."""
    original_layout = spark.conf.get(LAYOUT_CONFIG_KEY)
    spark.conf.set(LAYOUT_CONFIG_KEY, "large")
    yield
    spark.conf.set(LAYOUT_CONFIG_KEY, original_layout)


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
