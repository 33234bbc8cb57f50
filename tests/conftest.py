import pytest

from epitally.session import start_session
from tests.awkward import make_edge_case_tables
from tests.support import sample_folder, write_tables
from tests.worked_example import TABLES


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # The tests run many tiny query plans, for which the JVM's optimising compiler is not worth the overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the time zone, so use a non-UTC zone to expose any that do.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("epitally tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """A folder of realistic input tables, large enough to train the models."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A folder of small edge-case input tables with many nulls, ties, duplicates and malformed strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example(tmp_path_factory):
    """A folder with the tables from `tests.worked_example`."""
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A folder of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
