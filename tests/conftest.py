import os
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from riskframe.operators import skew
from riskframe.session import settings
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC Spark session, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force shuffle joins and disable partition coalescing to exercise large-input code paths."""
    monkeypatch.setattr(skew, "ALWAYS_BROADCAST_BYTES", -1)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture
def scratch_rows(spark, monkeypatch):
    """Record the row count of each scratch table materialized during the test."""
    row_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, **options):
        write_parquet(writer, path, **options)
        if Path(path).name.startswith("step-"):
            row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    return row_counts


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
