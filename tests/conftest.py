"""Shared Spark session and input data fixtures."""

import os
from pathlib import Path

import pytest

from linkdrift.session import build_session, fork_session
from tests.support.odd_wiki import generate_edge_case_wiki
from tests.support.tables import write_tables

TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "2",
    # Results must not depend on the time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # On small test data, code generation costs far more than it saves.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("linkdrift tests", "local[*]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def compiled(spark):
    """Return a session with code generation enabled, as in production."""
    return fork_session(
        spark,
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        },
    )


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session with auto-broadcast disabled, so jobs shuffle, salt and materialize as they do on large data."""
    return fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def wiki():
    return generate_edge_case_wiki()


@pytest.fixture(scope="session")
def odd_dir(wiki, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), wiki)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
