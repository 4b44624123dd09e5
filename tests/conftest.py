import os
import uuid
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from starload.session import SESSION_SETTINGS, session_settings
from starload.sources.operational import Sources
from starload.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import write_sources

# The suite runs thousands of tiny plans once each, so C2 JIT compilation is not worth its overhead.
JVM_OPTIONS = "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    os.environ.setdefault("_JAVA_OPTIONS", JVM_OPTIONS)
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Havana")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds sources from the given rows, leaving other tables empty."""
    return lambda **rows_by_table: Sources.open(
        spark, write_sources(tmp_path_factory.mktemp("s"), **rows_by_table)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: value})
        )


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan as a string."""
    settings("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
