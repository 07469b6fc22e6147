"""Shared SparkSession and test data fixtures."""

import os

import pytest

from shelftalk import settings
from shelftalk.session import get_spark
from tests import made_up

# The suite runs hundreds of tiny queries that finish too quickly to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Cluster nodes often have no locale set, so text handling must not depend on one.
ASCII_ENCODING_JVM_OPTION = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} {ASCII_ENCODING_JVM_OPTION}",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return get_spark("shelftalk tests", "local[*]", "OFF", conf)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the size thresholds so that small tables exercise the query plans for large ones."""
    configure(
        {
            settings.BROADCAST_BYTES_KEY: 1500,
            settings.GROUP_ROWS_KEY: 60,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["roomy", "tight"])
def either_limits(request):
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the provided dataset of 3,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables with a hot book (a skewed key) and edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory):
    """Write tables in which every sentence has the same terms, so every TF-IDF vector is zero."""
    text = "Dragons guard ancient gold. Ancient dragons guard gold! Dragons guard ancient gold."
    reviews = [
        made_up.make_review(i, "B1" if i < 30 else "B2", text, rating=1.0 + i % 4)
        for i in range(42)
    ]
    phrases = [{"phrase_id": 1, "phrase": "dragons"}]
    return made_up.write_tables(
        tmp_path_factory.mktemp("uniform"), reviews=reviews, search_phrases=phrases
    )
