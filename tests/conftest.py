import os
from contextlib import contextmanager

import pytest

from sluiceway.session import build_session
from tests.awkward import write_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries a failed task once to mimic cluster task retries."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so use one far from UTC that observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        previous_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def no_automatic_broadcast(settings):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def sample_tables(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
