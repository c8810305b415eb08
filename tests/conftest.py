import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that rejects implicit cross joins and uses a non-UTC zone to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "2g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory containing small tables of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory containing empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
