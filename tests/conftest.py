from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import write_tables
from tests.odd_rows import generate_edge_case_tables
from votemart.operators import similarity, skew
from votemart.session import build_session

# The tests run thousands of tiny stages, too short to benefit from the JVM's optimising compiler, and Hadoop spawns a
# process for every local file that it creates.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
]
if sys.platform == "linux":
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as "sf0.01" to its shared test data directory."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory populated with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def make_input(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new input directory; all other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def mart_dir(tmp_path) -> str:
    return str(tmp_path / "mart")


def create_large_scale_session(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """Create a session that forces large-scale code paths on small tables: no auto-broadcast, salting, many tiles."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 12)
    monkeypatch.setattr(similarity, "TILE_SIDE", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def large_spark(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    return create_large_scale_session(spark, monkeypatch)
